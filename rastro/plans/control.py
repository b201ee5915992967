"""Order-control requests: the month list, alert lists, cancellations,
classification, stages and working days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.operators import control as C
from rastro.operators import derived as V
from rastro.operators import orders as O
from rastro.operators import progress
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from rastro.session import checkpoint_dir, fresh_root


def cancel_fold(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Current hand-cancelled purchase orders (last command per order wins)."""
    return Inputs(spark, base_dir, params).cancelled()


def _month_list(i: Inputs) -> DataFrame:
    lo, hi = O.month_bounds(i.params.month)
    return C.po_control_sheet(i.unified_base(), lo, hi)


def po_control_sheet(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One month's purchase orders, newest first (first 5000)."""
    return _month_list(Inputs(spark, base_dir, params))


def _late(i: Inputs) -> DataFrame:
    seller = i.params.extra.get("seller") or i.sellers.first_display_name()
    return C.late_invoice_list(i.unified_base(), i.cancelled(), i.params.today, seller)


def late_invoice_list(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One seller's recent purchase orders still without an invoice, not cancelled."""
    return _late(Inputs(spark, base_dir, params))


def invoiced_not_collected(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Orders invoiced two or more days ago with no later stage."""
    i = Inputs(spark, base_dir, params)
    return C.invoiced_not_collected(i.unified_base(), i.params.today)


def recent_orders(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Purchase orders placed two to seven days ago."""
    i = Inputs(spark, base_dir, params)
    return C.recent_orders(i.unified_base(), i.params.today)


def _classified(i: Inputs) -> DataFrame:
    return C.order_classification(i.unified_base(), i.cancelled(), i.params.today)


def order_classification(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Class of every purchase order."""
    return _classified(Inputs(spark, base_dir, params)).select("pedido_compra", "dt_pedido", "classe")


def cancelled_in_month(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Hand-marked plus presumed cancellations per order month."""
    return C.cancelled_in_month(_classified(Inputs(spark, base_dir, params)))


def days_without_invoice(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Calendar days since order for orders without an invoice, not cancelled."""
    i = Inputs(spark, base_dir, params)
    return C.days_without_invoice(_classified(i), i.params.today)


def cancel_overlay(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The month list with cancellation details attached."""
    i = Inputs(spark, base_dir, params)
    return C.cancel_overlay(_month_list(i), i.cancelled())


def control_panel(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """One control-screen request: month list, late invoices, not collected,
    recent orders, the alert lists without cancelled orders."""
    i = Inputs(spark, base_dir, params)
    cancelled, today = i.cancelled(), i.params.today
    # the lists read one written slice of the base: the lines since the earliest day that any of them looks at
    checkpoint_dir(spark)
    since = min(O.month_bounds(i.params.month)[0], today - dt.timedelta(days=C.NOT_COLLECTED_LOOKBACK_DAYS))
    base = i.use_base(i.unified_base().where(F.col("dt_pedido") >= F.lit(since)).checkpoint())
    return C.control_panel(C.cancel_overlay(_month_list(i), cancelled), _late(i),
                           C.invoiced_not_collected(base, today), C.recent_orders(base, today), cancelled)


def current_stage(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Most advanced stage of every order line."""
    return V.current_stage(Inputs(spark, base_dir, params).unified_base())


def stage_days(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Days between adjacent stage dates of every order line."""
    return V.stage_days(Inputs(spark, base_dir, params).unified_base())


def business_days(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Working days from the order date to each later stage date of every line."""
    return V.business_days(Inputs(spark, base_dir, params).unified_base())


def run_order_stage_report(spark: SparkSession, base_dir: str, out_dir: str, params: RunParams | None = None) -> DataFrame:
    """Write the stage report as delimited text with a header row, and return it."""
    report = V.stage_report(Inputs(spark, base_dir, params).unified_base())
    as_is = {"header": True, "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    report.write.options(**as_is).csv(out_dir)
    return spark.read.schema(report.schema).options(**as_is).csv(out_dir)


def order_stage_report(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Stage dates of every purchase order with calendar and working days between them, exported to a fresh folder."""
    return run_order_stage_report(spark, base_dir, fresh_root(spark, "stages"), params)


def daily_backlog(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Purchase orders under way at the end of each day of the year up to today, by stage, with their mean age."""
    i = Inputs(spark, base_dir, params)
    orders = C.classified_orders(i.unified_base(), i.cancelled(), i.params.today)
    return progress.daily_backlog(orders, dt.date(i.params.year, 1, 1), i.params.today)


def delivery_forecast(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Expected delivery day of every open purchase order, from the times of delivered ones."""
    i = Inputs(spark, base_dir, params)
    # open and delivered orders are read from one written table
    checkpoint_dir(spark)
    orders = C.classified_orders(i.unified_base(), i.cancelled(), i.params.today)
    return progress.delivery_forecast(
        orders.select("pedido_compra", "uf", "classe", *[date for _, date in V.STAGES]).checkpoint())


def dunning_list(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Per seller, purchase orders of the last seven days (minus today and
    yesterday) still without an invoice for more than N calendar or working
    days, not cancelled; both day counts are returned."""
    i = Inputs(spark, base_dir, params)
    today = i.params.today
    base = i.unified_base()
    rows = base.where(F.col("dt_pedido").between(F.lit(today - dt.timedelta(days=C.ALERT_FROM_DAYS)),
                                                 F.lit(today - dt.timedelta(days=C.ALERT_TO_DAYS))))
    po = C.without_cancelled(C.po_rollup(rows).where(C.no_invoice()), i.cancelled())
    po = po.select("seller", "pedido_compra", "dt_pedido", F.lit(today).alias("_today"),
                   F.datediff(F.lit(today), F.col("dt_pedido")).cast("int").alias("dias_corridos"))
    po = V.with_working_days(po, [("dt_pedido", "_today", "dias_uteis")])
    n = i.params.dunning_days
    measure = "dias_uteis" if i.params.dunning_business_days else "dias_corridos"
    return po.where(F.col(measure) > n).select("seller", "pedido_compra", "dt_pedido", "dias_corridos",
                                               "dias_uteis")
