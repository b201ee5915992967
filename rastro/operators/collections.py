"""Indicators over the collections sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rastro.functions import dates as D


def first_per_collection_day(sheet: DataFrame) -> DataFrame:
    """The first line (lowest position) per (collection number, collection
    day); a null day is its own group. ``min_by`` is an aggregate, so this is
    a hash aggregation with map-side combine rather than a sort of each group."""
    cols = [c for c in sheet.columns if c not in ("ncoleta", "data_coleta")]
    g = sheet.groupBy("ncoleta", "data_coleta").agg(
        F.min_by(F.struct(*cols), F.col("linha")).alias("_f"))
    return g.select("ncoleta", "data_coleta", *[F.col(f"_f.{c}").alias(c) for c in cols])


def collections_monthly(first: DataFrame) -> DataFrame:
    """Per collection month: distinct collections, invoice value, mean sheet lead time."""
    return (first.groupBy(D.month_key("data_coleta").alias("mes"))
            .agg(F.countDistinct("ncoleta").alias("coletas"), F.sum("valor_nota").alias("valor_total"),
                 F.avg("lead_time").alias("lead_time")))


def collections_by_origin(first: DataFrame) -> DataFrame:
    """Per origin, over the latest collection month present.

    The latest month is a one-row aggregate joined back on equality (a
    broadcast of one row); no row of another month is grouped."""
    m = first.withColumn("mes", D.month_key("data_coleta"))
    latest = m.agg(F.max("mes").alias("mes"))
    return (m.join(latest, "mes")
            .groupBy("origem", "mes")
            .agg(F.countDistinct("ncoleta").alias("coletas"), F.sum("valor_nota").alias("valor_total"),
                 F.avg("lead_time").alias("lead_time"))
            .select("origem", "coletas", "valor_total", "lead_time", "mes"))


def collections_month_lead(monthly: DataFrame, order_lead: DataFrame) -> DataFrame:
    """Collection months with the order lead time of the same month; none -> null / 0."""
    lead = order_lead.select("mes", "lead_time_cliente", F.col("pedidos").alias("pedidos_cliente"))
    return (monthly.join(lead, "mes", "left")
            .withColumn("pedidos_cliente", F.coalesce("pedidos_cliente", F.lit(0)).cast("bigint")))


def collections_summary(month_lead: DataFrame, by_origin: DataFrame) -> DataFrame:
    """The two parts of the collections request, tagged."""
    cols = ["coletas", "valor_total", "lead_time"]
    return (month_lead.select(F.lit("mensal").alias("parte"), F.col("mes").alias("grupo"), *cols)
            .unionByName(by_origin.select(F.lit("origem").alias("parte"), F.col("origem").alias("grupo"),
                                          *cols)))
