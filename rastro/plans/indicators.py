"""Indicator requests: order rollup, seller-month KPIs, weekly lead time,
collection summaries, filter choices.

Order-level requests read the unified base for the request's period; the
sheet summaries read the typed sheet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.operators import collections as C
from rastro.operators import orders as O
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams


def _year_orders(i: Inputs, extra: tuple[str, ...] = ()) -> DataFrame:
    lo, hi = O.year_bounds(i.params.year)
    return O.order_rollup(i.order_lines(lo, hi), extra)


def order_rollup(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One row per marketplace order of the year."""
    return _year_orders(Inputs(spark, base_dir, params))


def kpi_seller_month(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """On-time counts and lead-time sums per seller and order month."""
    return O.kpi_seller_month(_year_orders(Inputs(spark, base_dir, params)))


def kpi_totals(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Per-seller and overall totals of the seller-month indicators."""
    return O.kpi_totals(kpi_seller_month(spark, base_dir, params))


def _weekly_orders(i: Inputs) -> DataFrame:
    lo, hi = O.weekly_window(i.params.today)
    return O.order_rollup(i.order_lines(lo, hi))


def lead_time_weekly(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Average days of each stage pair per Monday week, up to six weeks."""
    return O.lead_time_weekly(_weekly_orders(Inputs(spark, base_dir, params)))


def lead_time_cube(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Weekly lead times of all weeks for every seller and state, totals included."""
    i = Inputs(spark, base_dir, params)
    i.use_columns(O.CUBE_COLUMNS)
    return O.lead_time_cube(i.unified_base())


def iso_week_label(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """ISO week label of each week of the weekly lead-time view."""
    return O.iso_week_label(lead_time_weekly(spark, base_dir, params))


def stage_averages(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Average days per stage for one month's orders, without hand-cancelled ones."""
    i = Inputs(spark, base_dir, params)
    lo, hi = O.month_bounds(i.params.month)
    orders = O.order_rollup(i.order_lines(lo, hi), extra=("pedido_compra",))
    orders = orders.join(i.cancelled().select("pedido_compra"), "pedido_compra", "left_anti")
    return O.stage_averages(orders)


def order_lead_monthly(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Monthly average order-to-customer days."""
    return O.order_lead_monthly(_year_orders(Inputs(spark, base_dir, params)))


def distinct_values(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sorted distinct sellers, carriers and states of the order table."""
    return O.distinct_values(Inputs(spark, base_dir, params).unified_base())


def _sheet_year(i: Inputs) -> DataFrame:
    lo, hi = O.year_bounds(i.params.year)
    return C.first_per_collection_day(
        i.sheet_collections().where(F.col("data_coleta").between(F.lit(lo), F.lit(hi))))


def first_per_collection_day(spark: SparkSession, base_dir: str,
                             params: RunParams | None = None) -> DataFrame:
    """First sheet line per (collection number, collection day)."""
    first = C.first_per_collection_day(Inputs(spark, base_dir, params).sheet_collections())
    return first.select("ncoleta", "data_coleta", "linha")


def collections_monthly(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sheet collections per collection month."""
    return C.collections_monthly(_sheet_year(Inputs(spark, base_dir, params)))


def collections_by_origin(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sheet collections by origin in the latest collection month."""
    return C.collections_by_origin(_sheet_year(Inputs(spark, base_dir, params)))


def collections_month_lead(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Monthly collections with the same month's order-to-customer lead time."""
    i = Inputs(spark, base_dir, params)
    return C.collections_month_lead(C.collections_monthly(_sheet_year(i)),
                                    O.order_lead_monthly(_year_orders(i)))


def collections_summary(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Collections indicator request: monthly part and latest-month-by-origin part."""
    i = Inputs(spark, base_dir, params)
    year = _sheet_year(i)
    monthly = C.collections_month_lead(C.collections_monthly(year), O.order_lead_monthly(_year_orders(i)))
    return C.collections_summary(monthly, C.collections_by_origin(year))
