"""Order-level indicators over the unified base.

Every indicator starts from the order rollup: the lines of one marketplace
order reduced to one row (maximum of each attribute taken independently).
All of them are single-pass hash aggregations with map-side partial
aggregation; conditional counts and sums are evaluated in the same scan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.functions import dates as D

#: Filter value for order lines without a carrier.
NO_CARRIER = "sem"
ON_TIME, LATE, NOT_DELIVERED = "NO PRAZO", "FORA DO PRAZO", "SEM ENTREGA"

ORDER_DATES = ["dt_pedido", "emissao", "emissao_cte", "data_coleta", "data_embarque",
               "data_entrega", "dt_faturamento", "dt_entrega"]

#: Manifest columns that tell an order's seller, state and dates, and the invoice numbers that lead to more of its dates.
CUBE_COLUMNS = ["pedido", "n_fornecedor", "uf", "nota_fiscal_explode", "numero_documento_nove_posicoes", *ORDER_DATES]

# Stage pairs of the lead-time views: (name, from date, to date). 'total' is
# its own pair (order to customer), not the sum of the stages.
STAGE_PAIRS = [
    ("pedido_nf", "dt_pedido", "emissao"),
    ("nf_cte", "emissao", "emissao_cte"),
    ("cte_embarque", "emissao_cte", "data_embarque"),
    ("embarque_cd", "data_embarque", "data_entrega"),
    ("cd_faturamento", "data_entrega", "dt_faturamento"),
    ("faturamento_cliente", "dt_faturamento", "dt_entrega"),
    ("total", "dt_pedido", "dt_entrega"),
]


def filter_orders(base: DataFrame, date_from: dt.date | None = None, date_to: dt.date | None = None,
                  seller: str | None = None, uf: str | None = None,
                  carrier: str | None = None) -> DataFrame:
    """Optional equality filters and an inclusive order-date period, ANDed; the carrier ``NO_CARRIER`` means none at all."""
    cond = F.lit(True)
    if date_from is not None:
        cond = cond & (F.col("dt_pedido") >= F.lit(date_from))
    if date_to is not None:
        cond = cond & (F.col("dt_pedido") <= F.lit(date_to))
    for col, value in (("n_fornecedor", seller), ("uf", uf), ("transportadora", carrier)):
        if col == "transportadora" and value == NO_CARRIER:
            cond = cond & F.col(col).isNull()
        elif value is not None:
            cond = cond & (F.col(col) == F.lit(value))
    return base.where(cond)


def year_bounds(year: int) -> tuple[dt.date, dt.date]:
    return dt.date(year, 1, 1), dt.date(year, 12, 31)


def month_bounds(month: str) -> tuple[dt.date, dt.date]:
    y, m = (int(x) for x in month.split("-"))
    first = dt.date(y, m, 1)
    nxt = dt.date(y + (m == 12), m % 12 + 1, 1)
    return first, nxt - dt.timedelta(days=1)


def order_rollup(rows: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """One row per marketplace order (non-null ``pedido``); status is the
    text-greatest raw flag, trimmed and upper-cased."""
    aggs = [F.max("n_fornecedor").alias("seller"), F.max("uf").alias("uf")]
    aggs += [F.max(c).alias(c) for c in ORDER_DATES]
    aggs += [F.upper(F.trim(F.max("no_prazo"))).alias("status")]
    aggs += [F.max(c).alias(c) for c in extra]
    return rows.where(F.col("pedido").isNotNull()).groupBy("pedido").agg(*aggs)


def _count_if(cond):
    return F.count(F.when(cond, F.lit(1)))


def kpi_seller_month(orders: DataFrame) -> DataFrame:
    """On-time counts and non-negative lead-time sums per seller and order month."""
    diffs = {
        "pcd": D.days_between("data_entrega", "dt_pedido"),
        "ent": D.days_between("dt_entrega", "dt_pedido"),
        "cd": D.days_between("data_entrega", "data_coleta"),
    }
    o = orders.select("seller", D.month_key("dt_pedido").alias("mes"), "status",
                      *[D.nonneg(v).alias(f"d_{k}") for k, v in diffs.items()])
    aggs = [F.count(F.lit(1)).alias("pedidos"),
            _count_if(F.col("status") == ON_TIME).alias("no_prazo"),
            _count_if(F.col("status") == LATE).alias("fora_prazo"),
            _count_if(F.col("status") == NOT_DELIVERED).alias("sem_entrega")]
    for k in diffs:
        aggs += [F.sum(f"d_{k}").cast("bigint").alias(f"soma_{k}"),
                 F.count(f"d_{k}").alias(f"n_{k}")]
    return o.groupBy("seller", "mes").agg(*aggs)


def kpi_totals(groups: DataFrame) -> DataFrame:
    """Per seller and overall (seller null): summed counts, averages as
    sum of sums over sum of counts, on-time share of delivered orders
    (on time plus late)."""
    sums = ["pedidos", "no_prazo", "fora_prazo", "sem_entrega",
            "soma_pcd", "n_pcd", "soma_ent", "n_ent", "soma_cd", "n_cd"]
    r = groups.rollup("seller").agg(*[F.sum(c).alias(c) for c in sums],
                                    F.grouping("seller").alias("_total"))

    def ratio(a, b):
        return F.when(F.col(b) > 0, F.col(a) / F.col(b))

    delivered = F.col("no_prazo") + F.col("fora_prazo")
    return r.select(
        F.when(F.col("_total") == 1, F.lit(None).cast("string")).otherwise(F.col("seller")).alias("seller"),
        *[F.col(c).cast("bigint").alias(c) for c in ("pedidos", "no_prazo", "fora_prazo", "sem_entrega")],
        ratio("soma_pcd", "n_pcd").alias("media_pcd"),
        ratio("soma_ent", "n_ent").alias("media_ent"),
        ratio("soma_cd", "n_cd").alias("media_cd"),
        F.when(delivered > 0, F.col("no_prazo") * 100.0 / delivered).alias("pct_no_prazo"))


def weekly_window(until: dt.date, since: dt.date | None = None, weeks: int = 6) -> tuple[dt.date, dt.date]:
    """Order-date window of the weekly view: from the Monday ``weeks - 1``
    weeks before the week of ``until`` (or ``since`` when later) to ``until``."""
    monday = until - dt.timedelta(days=until.weekday())
    start = monday - dt.timedelta(weeks=weeks - 1)
    if since is not None and since > start:
        start = since
    return start, until


def _pair_aggs(pairs=STAGE_PAIRS):
    aggs = []
    for name, a, b in pairs:
        d = D.nonneg(D.days_between(b, a))
        aggs += [F.avg(d).alias(f"{name}_media"), F.count(d).alias(f"{name}_n")]
    return aggs


def lead_time_weekly(orders: DataFrame) -> DataFrame:
    """Per Monday week of the order date: orders and mean/count of every
    stage pair's non-negative day difference. Weeks without orders are absent."""
    return (orders.withColumn("semana", D.monday_of("dt_pedido"))
            .groupBy("semana").agg(F.count(F.lit(1)).alias("pedidos"), *_pair_aggs()))


def lead_time_cube(base: DataFrame) -> DataFrame:
    """``lead_time_weekly`` for every seller and state that the orders can be filtered by, '' standing for all.

    An order can have lines of two sellers or states and then counts under both, so lines are dealt to the choices before
    orders are formed. What the lines of an order, seller and state say is combined first, which leaves few
    rows to deal. Blank names and states are no choice of their own."""
    def choice(column: str) -> Column:
        return F.when(F.trim(column) != "", F.col(column))

    lines = (base.where("pedido is not null and dt_pedido is not null")
             .groupBy("pedido", choice("n_fornecedor").alias("_seller"), choice("uf").alias("_uf"))
             .agg(*[F.max(c).alias(c) for c in ORDER_DATES]))
    both = {name: F.explode(F.array_compact(F.array(F.lit(""), F.col(f"_{name}")))) for name in ("seller", "uf")}
    orders = (lines.withColumn("seller", both["seller"]).withColumn("uf", both["uf"])
              .groupBy("seller", "uf", "pedido").agg(*[F.max(c).alias(c) for c in ORDER_DATES]))
    return (orders.groupBy("seller", "uf", D.monday_of("dt_pedido").alias("semana"))
            .agg(F.count(F.lit(1)).alias("pedidos"), *_pair_aggs()))


def stage_averages(orders: DataFrame) -> DataFrame:
    """One row per stage pair: mean and count of non-negative differences."""
    wide = orders.agg(*_pair_aggs())
    stack = ", ".join(f"'{n}', `{n}_media`, `{n}_n`" for n, _, _ in STAGE_PAIRS)
    return wide.selectExpr(f"stack({len(STAGE_PAIRS)}, {stack}) as (etapa, media, n)")


def order_lead_monthly(orders: DataFrame) -> DataFrame:
    """Per order month: mean and count of non-negative order-to-customer days."""
    dias = D.nonneg(D.days_between("dt_entrega", "dt_pedido"))
    return (orders.select(D.month_key("dt_pedido").alias("mes"), dias.alias("dias"))
            .groupBy("mes").agg(F.avg("dias").alias("lead_time_cliente"),
                                F.count("dias").alias("pedidos")))


def iso_week_label(weeks: DataFrame) -> DataFrame:
    """'W' + ISO week number of each week start."""
    return weeks.select("semana", F.concat(F.lit("W"), F.weekofyear("semana").cast("string")).alias("rotulo"))


def distinct_values(base: DataFrame) -> DataFrame:
    """Filter choices: distinct non-blank sellers, carriers and states.

    One scan: each row emits its three (field, value) pairs, then one
    distinct aggregation with map-side combine."""
    pairs = F.array(*[F.struct(F.lit(name).alias("campo"), F.col(col).alias("valor"))
                      for name, col in (("seller", "n_fornecedor"), ("transportadora", "transportadora"),
                                        ("uf", "uf"))])
    p = base.select(F.explode(pairs).alias("p")).select("p.campo", "p.valor")
    return (p.where(F.col("valor").isNotNull() & (F.trim("valor") != ""))
            .distinct().orderBy("campo", "valor"))
