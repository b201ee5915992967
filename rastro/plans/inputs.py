"""Reading the input tables of one folder and building the shared steps.

``Inputs`` reads lazily; nothing is computed until a query's result is
consumed, so each request compiles to one Spark plan in which Catalyst prunes
the columns and pushes the filters of that request into the scans. Shared
sub-plans (the unified base used by several lists of one request) are
de-duplicated by Spark's exchange reuse.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.functions.sellers import SellerAliases
from rastro.operators import commands, ingest, orders, sync, unify
from rastro.plans.params import RunParams
from rastro.sources import sheet as S
from rastro.sources import tables as T


def _memo(method):
    """Build a step once per request: repeated uses share one plan object,
    which also lets Spark reuse its exchanges."""
    @wraps(method)
    def wrapper(self):
        key = method.__name__
        if key not in self._built:
            self._built[key] = method(self)
        return self._built[key]
    return wrapper


class Inputs:
    def __init__(self, spark: SparkSession, base_dir: str, params: RunParams | None = None):
        self.spark = spark
        self.base_dir = base_dir
        self.params = params or RunParams()
        self._built: dict = {}
        self._tables: dict = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = T.read_table(self.spark, self.base_dir, name)
        return self._tables[name]

    @cached_property
    def sellers(self) -> SellerAliases:
        return SellerAliases(self.table(T.SELLER_ALIASES))

    # -- manifest
    @_memo
    def manifest_raw(self) -> DataFrame:
        df = self.table(T.MANIFEST)
        return df.toDF(*[c.lower() for c in df.columns]).select(*T.MANIFEST_COLUMNS)

    @_memo
    def manifest_distinct(self) -> DataFrame:
        return ingest.scan_distinct(self.manifest_raw())

    @_memo
    def manifest_retained(self) -> DataFrame:
        return ingest.rolling_retention(self.manifest_distinct(), self.params.today)

    def use_columns(self, columns: list[str]) -> None:
        """Leave all other manifest columns null in what follows, for requests to which repeated lines make no difference.

        Lines that differ in nothing else then become one, and the shuffles carry these columns alone. A published base
        needs no manifest and stays as it is."""
        if self.params.published_dir:
            return
        raw = self.manifest_raw()
        self._built["manifest_raw"] = raw.select(*[
            F.col(c) if c in columns else F.lit(None).cast(raw.schema[c].dataType).alias(c) for c in raw.columns])

    def use_manifest(self, written: DataFrame) -> None:
        """Build what follows from a written copy of the retained manifest."""
        self._built["manifest_retained"] = written

    # -- sides of the unified base
    @_memo
    def tracking_rollup(self) -> DataFrame:
        return ingest.tracking_rollup(self.table(T.TRACKING), self.sellers)

    @_memo
    def doc_by_invoice(self) -> DataFrame:
        return ingest.doc_by_invoice(self.table(T.CARRIER_DOCS), self.sellers)

    @_memo
    def carrier_docs(self) -> DataFrame:
        return ingest.carrier_doc_ingest(self.table(T.CARRIER_DOCS), self.sellers)

    @_memo
    def invoice_date_set(self) -> DataFrame:
        return ingest.invoice_date_set(self.table(T.SELLER_INVOICES), self.sellers)

    def sheet_raw(self) -> DataFrame:
        return self.table(T.SHEET)

    @_memo
    def sheet_collections(self) -> DataFrame:
        return S.sheet_collections(self.sheet_raw())

    @_memo
    def sheet_invoice_rows(self) -> DataFrame:
        return ingest.sheet_invoice_rows(self.sheet_raw(), self.sellers)

    @_memo
    def unified_base(self) -> DataFrame:
        """The published base when the params name its folder, else one built from the feeds."""
        if self.params.published_dir:
            return self._published_base().drop(unify.MONTH)
        return unify.lines_with_known(self.manifest_retained(), self.known_by_invoice(), self.sellers)

    @_memo
    def known_by_invoice(self) -> DataFrame:
        """What the sources besides the manifest say of each invoice."""
        return unify.known_by_invoice({
            "tracking": self.tracking_rollup(), "documento": self.doc_by_invoice(), "nota": self.invoice_date_set(),
            "planilha": self.sheet_invoice_rows().withColumnRenamed("nota_fiscal_explode", "nf")})

    def use_base(self, lines: DataFrame) -> DataFrame:
        """Answer what follows from the given base lines."""
        self._built["unified_base"] = lines
        return lines

    @_memo
    def _published_base(self) -> DataFrame:
        table_dir = f"{self.params.published_dir.rstrip('/')}/base_geral"
        version = sync.current_version(self.spark, table_dir)
        if version is None:
            raise FileNotFoundError(f"no unified base has been published to {table_dir}")
        return self.spark.read.parquet(f"{table_dir}/version={version}")

    def order_lines(self, first: dt.date, last: dt.date) -> DataFrame:
        """Base lines of the orders of a period, or of the params' own, that pass the params' filters.

        Of a published base only the months of the period are read."""
        p = self.params
        first, last = p.orders_from or first, p.orders_to or last
        base = self.unified_base()
        if p.published_dir:
            base = (self._published_base()
                    .filter(F.col(unify.MONTH).between(F.lit(first.replace(day=1)), F.lit(last))).drop(unify.MONTH))
        return orders.filter_orders(base, first, last, p.seller, p.uf, p.carrier)

    # -- command logs
    @_memo
    def cancelled(self) -> DataFrame:
        return commands.cancel_fold(self.table(T.CANCEL_COMMANDS))
