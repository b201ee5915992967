"""Weekly lead times for every seller and state."""

import datetime as dt

from rastro.operators import orders as O
from rastro.operators import sync as Y
from rastro.operators import unify
from rastro.plans import indicators
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from tests.compare import spark_rows

DAY = dt.date(2026, 9, 7)  # a Monday


def test_an_order_counts_under_each_choice_of_its_lines_and_once_under_all(spark):
    lines = [(1, "A", "SP", DAY, 2), (1, "B", "SP", DAY, 4), (1, "B", "SP", DAY, 4), (2, "A", None, DAY, None),
             (3, " ", "", DAY, 6), (4, None, "RJ", DAY, -1), (None, "A", "SP", DAY, 1), (5, "A", "SP", None, 1)]
    dates = [c for c in O.ORDER_DATES if c not in ("dt_pedido", "dt_entrega")]
    base = spark.createDataFrame(
        [(p, s, uf, day, day and days and day + dt.timedelta(days=days), *[None] * len(dates)) for p, s, uf, day, days in lines],
        ", ".join(["pedido long, n_fornecedor string, uf string, dt_pedido date, dt_entrega date", *[f"{c} date" for c in dates]]))
    cube = O.lead_time_cube(base)
    assert {(r["seller"], r["uf"]): (r["pedidos"], r["total_media"], r["total_n"]) for r in cube.collect()} == {
        ("", ""): (4, 5.0, 2), ("", "SP"): (1, 4.0, 1), ("", "RJ"): (1, None, 0), ("A", ""): (2, 2.0, 1),
        ("A", "SP"): (1, 2.0, 1), ("B", ""): (1, 4.0, 1), ("B", "SP"): (1, 4.0, 1)}
    assert O.lead_time_cube(base.limit(0)).count() == 0


def test_the_cube_shuffles_only_the_columns_that_it_needs(spark, odd):
    cube = indicators.lead_time_cube(spark, odd)
    assert spark_rows(cube) == spark_rows(O.lead_time_cube(Inputs(spark, odd).unified_base()))
    plan = cube._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("bairro" in line or "documento_compras" in line)]


def test_the_cube_of_a_published_base_needs_no_feeds(spark, small, tmp_path):
    base = Inputs(spark, small).unified_base()
    Y.publish(unify.by_month(base), f"{tmp_path}/base_geral", "v1", partition_by=[unify.MONTH])
    cube = indicators.lead_time_cube(spark, f"{tmp_path}/no_feeds", RunParams(published_dir=str(tmp_path)))
    assert spark_rows(cube) == spark_rows(O.lead_time_cube(base))
