"""The unified base: one row per manifest line with unified stage dates, carriers and documents.

Four sources know something of an invoice besides the manifest: carrier tracking, the air carrier's documents, the
seller's invoices and the collections sheet. ``KNOWN`` states what each says in terms of the base's own columns. Their
rows are stacked and grouped once by (invoice, seller), where each column takes the value of the first source, in the
order of ``KNOWN``, that has one. The manifest then meets one table that is unique on its key, in one join.

The manifest's own stage dates come before all others, but count only when tracking has the invoice for the same
seller: the feed took them from tracking by invoice number alone, which different sellers share.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.functions import dates as D
from rastro.functions import keys as K
from rastro.functions.sellers import SellerAliases
from rastro.operators.ingest import AIR_CARRIER_LABEL, PAIR_SEP
from rastro.sources.tables import MANIFEST_COLUMNS

LINE_COLUMNS = MANIFEST_COLUMNS[:22]
#: Column by which a published base is partitioned: the first day of the order's month.
MONTH = "mes_pedido"
STAGE_DATES = ["data_coleta", "emissao_cte", "data_embarque", "data_entrega"]

#: Base column -> SQL expression over the source's row, by source and in order of precedence.
KNOWN = {
    "tracking": {
        "data_coleta": "tk_coleta", "emissao_cte": "tk_emissao_cte", "data_embarque": "tk_embarque",
        "data_entrega": "tk_entrega", "transportadora": "tk_transportadora", "cte": "tk_cte",
        "transportes": "tk_transportes"},
    "documento": {
        "data_coleta": "bt_emissao", "emissao_cte": "bt_emissao", "data_embarque": "bt_emissao",
        "transportadora": f"if(bt_cte is null, null, '{AIR_CARRIER_LABEL}')", "cte": "bt_cte",
        "transportes": "bt_transportes"},
    "planilha": {
        "data_coleta": "data_coleta", "emissao_cte": "data_cte",
        "data_embarque": f"if(contains(upper(transportadora), '{AIR_CARRIER_LABEL}'), data_cte, null)",
        "data_entrega": "agenda_cd", "transportadora": "transportadora", "cte": "cte",
        "transportes": f"transportadora || '{PAIR_SEP}' || ifnull(cte, '')",
        "pl_ncoleta": "ncoleta", "pl_agenda_cd": "agenda_cd", "pl_status": "status"},
    "nota": {"invoice_days": "dates"},
}


def known_by_invoice(sources: dict[str, DataFrame]) -> DataFrame:
    """What the sources of ``KNOWN`` say together, one row per (invoice, seller), in columns named ``known_<base column>``.

    Each source is unique on (invoice, seller), so a group has one row per source at most. known_transportes joins the
    lists of all sources; known_source names the one that gave data_entrega.
    """
    stacked = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        sources[name].filter("nf is not null and seller is not null").selectExpr(
            "nf", "seller", f"{rank} as rank", f"'{name}' as source", *[f"{value} as {c}" for c, value in says.items()])
        for rank, (name, says) in enumerate(KNOWN.items())])

    def first(column: str, having: str) -> Column:
        return F.min_by(column, F.when(F.col(having).isNotNull(), F.col("rank")))

    columns = dict.fromkeys(c for says in KNOWN.values() for c in says if c != "transportes")
    lists = F.array_sort(F.collect_list(F.struct("rank", "transportes")))["transportes"]
    return stacked.groupBy(F.col("nf").alias("invoice"), "seller").agg(
        *[first(c, c).alias(f"known_{c}") for c in columns],
        first("source", "data_entrega").alias("known_source"),
        F.nullif(F.concat_ws(",", lists), F.lit("")).alias("known_transportes"),
        F.bool_or(F.col("source") == "tracking").alias("tracked"))


def keyed_lines(manifest: DataFrame, sellers: SellerAliases) -> DataFrame:
    """Manifest lines with their join key (invoice, seller).

    A missing invoice is filled from the 9-digit document number. Lines that can match nothing, for want of an
    invoice or a known seller, get an invoice that does not occur elsewhere, which spreads them over all partitions.
    """
    lines = sellers.attach(manifest, "n_fornecedor", "seller").withColumn(
        "nota_fiscal_explode", F.ifnull("nota_fiscal_explode", K.invoice_key("numero_documento_nove_posicoes")))
    nowhere = F.concat(F.lit("~"), F.xxhash64(*MANIFEST_COLUMNS).cast("string"))
    return lines.withColumn("invoice", F.ifnull(
        F.when(F.col("seller").isNotNull(), K.invoice_key("nota_fiscal_explode")), nowhere))


def unified_base(manifest: DataFrame, tracking: DataFrame, documents: DataFrame, invoice_days: DataFrame,
                 sheet: DataFrame, sellers: SellerAliases, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base over distinct, retained manifest lines and the four sources, each unique on its invoice and seller.

    emissao is the first day on or after the order day on which the seller issued an invoice of this number, since
    numbers are used again in later years; without one it is the manifest's. ``keep`` names columns to have besides, of the
    manifest or the join key (invoice, seller).
    """
    known = known_by_invoice({"tracking": tracking, "documento": documents, "nota": invoice_days,
                              "planilha": sheet.withColumnRenamed("nota_fiscal_explode", "nf")})
    return lines_with_known(manifest, known, sellers, keep)


def lines_with_known(manifest: DataFrame, known: DataFrame, sellers: SellerAliases, keep: tuple[str, ...] = ()) -> DataFrame:
    """The base over manifest lines and what ``known_by_invoice`` gave for them."""
    own = {c: F.when(F.col("tracked"), D.plausible_date(c)) for c in ["emissao", *STAGE_DATES]}
    issued = F.array_min(F.filter("known_invoice_days", lambda day: day >= F.col("dt_pedido")))
    return keyed_lines(manifest, sellers).join(known, ["invoice", "seller"], "left").select(
        *keep, *LINE_COLUMNS,
        F.ifnull(issued, own["emissao"]).alias("emissao"),
        *[F.ifnull(own[c], F.col(f"known_{c}")).alias(c) for c in STAGE_DATES],
        F.when(own["data_entrega"].isNotNull(), "manifest").otherwise(F.col("known_source")).alias("fonte_entrega_cd"),
        *[F.col(f"known_{c}").alias(c) for c in ("transportadora", "cte", "transportes",
                                                 "pl_ncoleta", "pl_agenda_cd", "pl_status")])


def by_month(base: DataFrame) -> DataFrame:
    """The base with its ``MONTH``, dealt out so that each month is written to few files of even size."""
    return base.withColumn(MONTH, F.trunc("dt_pedido", "month")).hint("rebalance", F.col(MONTH))
