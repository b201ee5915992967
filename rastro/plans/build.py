"""Requests over the cleaned sources and the unified base itself.

Each function takes a session, the folder holding the input tables and
optional ``RunParams``, and returns the result DataFrame (lazy).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.functions import keys as K
from rastro.operators import audits, ingest
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from rastro.sources import sheet as S
from rastro.sources import tables as T


def scan_distinct(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The raw manifest feed with exact repeated rows removed."""
    return Inputs(spark, base_dir, params).manifest_distinct()


def rolling_retention(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Distinct manifest lines minus old lines that never got an invoice."""
    return Inputs(spark, base_dir, params).manifest_retained()


def sheet_collections(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Typed collections sheet lines that carry a collection number."""
    return Inputs(spark, base_dir, params).sheet_collections()


def sheet_invoice_rows(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One sheet line per (invoice, seller); the latest line wins."""
    return Inputs(spark, base_dir, params).sheet_invoice_rows()


def tracking_rollup(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Tracking items reduced to one row per (invoice, seller)."""
    return Inputs(spark, base_dir, params).tracking_rollup()


def carrier_doc_ingest(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Eligible air documents, one row per (document, seller) with their invoices."""
    return Inputs(spark, base_dir, params).carrier_docs()


def doc_by_invoice(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Earliest air document day, documents and carrier pairs per (invoice, seller)."""
    return Inputs(spark, base_dir, params).doc_by_invoice()


def invoice_date_set(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sorted set of valid seller invoice days per (invoice, seller)."""
    return Inputs(spark, base_dir, params).invoice_date_set()


def unified_base(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per retained manifest line with unified dates, carriers and documents."""
    return Inputs(spark, base_dir, params).unified_base()


def fill_rate_audit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Non-null stage dates before and after unification, and delivery provenance."""
    i = Inputs(spark, base_dir, params)
    return audits.fill_rate(i.manifest_retained(), i.unified_base())


def key_collision_audit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Invoice numbers used by more than one seller."""
    i = Inputs(spark, base_dir, params)
    m = i.sellers.attach(i.manifest_distinct().select("nota_fiscal_explode", "n_fornecedor"),
                         "n_fornecedor", "seller")
    return audits.key_collisions(m.select(K.invoice_key("nota_fiscal_explode").alias("nf"), "seller"))


def key_agreement_audit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Agreement of the manifest's two invoice columns where both are present."""
    return audits.key_agreement(Inputs(spark, base_dir, params).manifest_distinct())


def duplicate_profile(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Rows against distinct rows of each raw feed."""
    i = Inputs(spark, base_dir, params)
    return audits.duplicate_profile({
        T.MANIFEST: i.table(T.MANIFEST),
        T.TRACKING: i.table(T.TRACKING),
        T.PORTAL_COMMANDS: i.table(T.PORTAL_COMMANDS),
    })


def date_trust_audit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Manifest lines whose own stage dates the unified base does not trust, with the reason."""
    i = Inputs(spark, base_dir, params)
    return audits.date_trust(i.manifest_distinct(), i.tracking_rollup(), i.invoice_date_set(), i.sellers)


def invoice_trail(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """How many distinct rows of each of the five feeds know an invoice of a seller."""
    i = Inputs(spark, base_dir, params)
    number = F.ifnull(F.col("nota_fiscal_explode").cast("string"), F.col("numero_documento_nove_posicoes").cast("string"))
    sheet = S.typed_cells(i.sheet_raw().distinct())

    def keyed(rows: DataFrame, invoice: Column, name: str) -> DataFrame:
        return i.sellers.attach(rows, name, "seller").select(invoice.alias("nf"), "seller")

    return audits.invoice_trail({
        "manifesto": keyed(i.manifest_distinct(), K.invoice_key(number), "n_fornecedor"),
        "notas": keyed(i.table(T.SELLER_INVOICES).distinct(), K.invoice_key("nfe"), "nome_forn_emitente"),
        "tracking": keyed(i.table(T.TRACKING).distinct(), K.invoice_key("nota_fiscal_explode"), "nome_forn"),
        "ctes": keyed(i.table(T.CARRIER_DOCS).distinct(), K.invoice_key("nfe"), "nome_transportador_forn"),
        "planilha": keyed(sheet, F.explode(F.array_distinct(K.invoice_keys_of_cell(S.INVOICES))), "fornecedor"),
    })
