"""Requests that read the published unified base, and the filters of the order indicators."""

import datetime as dt
import tempfile
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from rastro.plans import build, indicators, sync
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from tests.compare import spark_rows


@pytest.fixture(scope="module")
def published(spark, odd):
    root = tempfile.mkdtemp(prefix="publish-")
    sync.run_scheduled_sync(spark, odd, root)
    return RunParams(published_dir=root)


def test_published_base_gives_the_same_answers(spark, odd, published):
    for request in (build.unified_base, indicators.kpi_seller_month, indicators.stage_averages):
        assert spark_rows(request(spark, odd, published)) == spark_rows(request(spark, odd))


def test_a_month_reads_only_its_partition(spark, odd, published):
    lines = Inputs(spark, odd, published).order_lines(dt.date(2026, 9, 1), dt.date(2026, 9, 30))
    months = {name.split("mes_pedido=")[1].split("/")[0] for name, in
              lines.select(F.input_file_name()).distinct().collect()}
    assert months == {"2026-09-01"}
    scan = next(line for line in lines._jdf.queryExecution().executedPlan().toString().split("\n") if "FileScan" in line)
    assert "PartitionFilters: [isnotnull(mes_pedido" in scan


def test_nothing_published_is_an_error(spark, odd):
    with pytest.raises(FileNotFoundError):
        build.unified_base(spark, odd, RunParams(published_dir=tempfile.mkdtemp(prefix="publish-")))


def test_order_filters(spark, odd, published):
    year = (dt.date(2026, 1, 1), dt.date(2026, 12, 31))
    every = Inputs(spark, odd, published).order_lines(*year).cache()
    some = every.filter("n_fornecedor is not null and uf is not null and transportadora is not null").first()
    wanted = {"seller": ("n_fornecedor", some["n_fornecedor"]), "uf": ("uf", some["uf"]),
              "carrier": ("transportadora", some["transportadora"])}
    for names in (["seller"], ["uf"], ["carrier"], ["seller", "uf", "carrier"]):
        got = Inputs(spark, odd, replace(published, **{n: wanted[n][1] for n in names})).order_lines(*year)
        expected = every
        for n in names:
            expected = expected.filter(F.col(wanted[n][0]) == wanted[n][1])
        assert spark_rows(got) == spark_rows(expected)


def test_typed_period(spark, odd, published):
    got = Inputs(spark, odd, published.with_period("2026-03-05", "2026-04-02")).order_lines(dt.date(2026, 9, 1), dt.date(2026, 9, 30))
    first, last = got.agg(F.min("dt_pedido"), F.max("dt_pedido")).first()
    assert dt.date(2026, 3, 5) <= first <= last <= dt.date(2026, 4, 2)
    for typed in (("2026-04-02", "2026-03-05"), ("2026-02-30", "2026-03-05"), ("", "2026-03-05")):
        with pytest.raises(ValueError):
            published.with_period(*typed)
