"""Data-quality audits: key collisions, key agreement, fill rates, repetition."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.functions import keys as K
from rastro.functions.sellers import SellerAliases

FILL_DATES = ["data_coleta", "emissao", "emissao_cte", "data_embarque", "data_entrega"]


def key_collisions(keyed: DataFrame) -> DataFrame:
    """Invoice keys carried by two or more distinct sellers (columns nf, seller).

    Distinct (nf, seller) pairs first - a partial aggregation that collapses
    the repetition before the shuffle - then a count per invoice."""
    pairs = keyed.where(F.col("nf").isNotNull() & F.col("seller").isNotNull()).distinct()
    g = pairs.groupBy("nf").agg(F.count(F.lit(1)).alias("n_sellers"),
                                F.array_join(F.sort_array(F.collect_list("seller")), ",").alias("sellers"))
    return g.where(F.col("n_sellers") >= 2)


def key_agreement(manifest: DataFrame) -> DataFrame:
    """Lines where both invoice columns give a key, and how many agree."""
    a = K.invoice_key("nota_fiscal_explode")
    b = K.invoice_key("numero_documento_nove_posicoes")
    both = a.isNotNull() & b.isNotNull()
    r = manifest.agg(F.count(F.when(both, F.lit(1))).alias("n_both"),
                     F.count(F.when(both & (a == b), F.lit(1))).alias("n_equal"))
    return r.withColumn("n_differ", F.col("n_both") - F.col("n_equal"))


def fill_rate(manifest: DataFrame, base: DataFrame) -> DataFrame:
    """Non-null count of each stage date before (manifest) and after (unified
    base) unification, plus the row count of each delivery provenance."""
    before = manifest.agg(*[F.count(c).alias(c) for c in FILL_DATES])
    after = base.agg(*[F.count(c).alias(c) for c in FILL_DATES])
    stack = ", ".join(f"'{c}', `{c}`" for c in FILL_DATES)
    b = before.selectExpr(f"stack({len(FILL_DATES)}, {stack}) as (measure, before)")
    a = after.selectExpr(f"stack({len(FILL_DATES)}, {stack}) as (measure, after)")
    dates = b.join(a, "measure")
    sources = (base.groupBy("fonte_entrega_cd").agg(F.count(F.lit(1)).alias("after"))
               .select(F.concat(F.lit("fonte:"), F.coalesce("fonte_entrega_cd", F.lit("null"))).alias("measure"),
                       F.lit(None).cast("bigint").alias("before"), "after"))
    return dates.select("measure", F.col("before").cast("bigint"), F.col("after").cast("bigint")) \
        .unionByName(sources)


def duplicate_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, distinct rows and the share of exact repetition of each table.

    One aggregation per table: group by every column (copies are combined
    map-side), then sum the group sizes (total) and count the groups."""
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
        r = groups.agg(F.sum("_n").alias("total"), F.count(F.lit(1)).alias("distinct"))
        parts.append(r.select(
            F.lit(name).alias("table_name"), F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
            F.col("distinct").cast("bigint").alias("distinct"),
            F.when(F.col("total") > 0, 1 - F.col("distinct") / F.col("total")).alias("duplicate_ratio")))
    return reduce(DataFrame.unionByName, parts)


def date_trust(lines: DataFrame, tracking: DataFrame, invoice_days: DataFrame, sellers: SellerAliases) -> DataFrame:
    """Manifest lines whose own stage dates are not theirs, with the reason (motivo): ordem, pedido_compra, nf, motivo.

    The feed took these dates from tracking by invoice number alone. All that tracking and the seller invoices know of a number is
    gathered in one row, which tells a number that tracking knows for another seller only from one that it does not know.
    Lines without a number get one of their own that nothing matches, so that they do not pile up in one task."""
    def of_source(rows: DataFrame, column: str, value: Column) -> DataFrame:
        return rows.where("nf is not null and seller is not null").select("nf", value.alias(column))

    known = (of_source(tracking, "tracked", F.col("seller"))
             .unionByName(of_source(invoice_days, "issued", F.struct("seller", "dates")), allowMissingColumns=True)
             .groupBy(F.col("nf").alias("_key")).agg(F.collect_set("tracked").alias("tracked"), F.collect_list("issued").alias("issued")))
    number = K.invoice_key(F.coalesce("nota_fiscal_explode", "numero_documento_nove_posicoes"))
    dated = lines.where(F.coalesce(*[F.col(c) for c in FILL_DATES]).isNotNull())
    own = sellers.attach(dated, "n_fornecedor", "seller").withColumn("nf", number).withColumn(
        "_key", F.coalesce("nf", F.concat(F.lit("~"), F.xxhash64("ordem", "pedido").cast("string"))))
    in_tracking = F.coalesce(F.size("tracked") > 0, F.lit(False))
    same_seller = F.coalesce(F.array_contains("tracked", F.col("seller")), F.lit(False))
    issued_later = F.exists("issued", lambda i: (i["seller"] == F.col("seller")) & F.exists(
        i["dates"], lambda day: day >= F.col("dt_pedido")))
    reason = (F.when(in_tracking & ~same_seller, "outro_seller").when(~in_tracking, "sem_tracking")
              .when((F.col("emissao") < F.col("dt_pedido")) & issued_later, "nf_reutilizada"))
    return own.join(known, "_key", "left").select("ordem", "pedido_compra", "nf", reason.alias("motivo")).where("motivo is not null")


def invoice_trail(feeds: dict[str, DataFrame]) -> DataFrame:
    """How many rows of each feed know an invoice: a row for each (nf, seller) with a count for every feed, 0 where it is missing.

    A feed has a row (nf, seller) for each invoice that one of its rows names; those without number or known seller are left out."""
    named = reduce(DataFrame.unionByName, [rows.withColumn("feed", F.lit(feed)) for feed, rows in feeds.items()])
    return named.dropna(subset=["nf", "seller"]).groupBy("nf", "seller").agg(
        *[F.count_if(F.col("feed") == feed).alias(feed) for feed in feeds])
