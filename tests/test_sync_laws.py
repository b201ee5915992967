"""Laws of the change sets and the publishing run."""

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from rastro.operators import sync as Y
from rastro.plans import sync
from rastro.plans.inputs import Inputs
from rastro.sources import tables as T
from tests.compare import spark_rows


def test_change_set_applied_to_target_gives_source(spark, odd):
    i = Inputs(spark, odd)
    source = i.manifest_retained()
    target = T.read_manifest(spark, odd, T.MANIFEST_MIRROR)
    changes = Y.change_set(source, target)
    inserts = changes.where(F.col("op") == "insert").drop("op")
    deletes = changes.where(F.col("op") == "delete").drop("op")
    applied = Y.null_safe_anti(target, deletes).unionByName(inserts)
    assert spark_rows(applied) == spark_rows(source.distinct())
    assert Y.change_set(source, applied).count() == 0
    both = inserts.intersect(deletes)
    assert both.count() == 0


def test_change_set_treats_nulls_as_equal(spark):
    a = spark.createDataFrame([(1, None), (2, "x"), (2, "x")], "k int, v string")
    b = spark.createDataFrame([(1, None), (3, "")], "k int, v string")
    got = sorted((r["op"], r["k"]) for r in Y.change_set(a, b).collect())
    assert got == [("delete", 3), ("insert", 2)]


def test_shrink_guard(spark):
    src = spark.createDataFrame([(i,) for i in range(4)], "k int")
    tgt = spark.createDataFrame([(i,) for i in range(10)], "k int")
    assert Y.shrink_guard(src, tgt).first()["abort"] is True
    assert Y.shrink_guard(src, tgt.limit(0)).first()["abort"] is False
    with pytest.raises(Y.ShrinkGuardError):
        Y.check_guard(src, tgt, "t")


def test_scheduled_run_twice_is_idempotent(spark, small):
    root = tempfile.mkdtemp(prefix="publish-")
    first = {r["tabela"]: r for r in sync.run_scheduled_sync(spark, small, root).collect()}
    assert set(first) == {"entregas_mkt", "tracking_aereo", "ctes_aereo", "base_geral", "coletas_planilha"}
    assert first["base_geral"]["inseridos"] == first["base_geral"]["total_origem"]
    second = sync.run_scheduled_sync(spark, small, root).collect()
    assert all(r["inseridos"] == 0 and r["removidos"] == 0 for r in second)
    published = Y.read_published(spark, f"{root}/entregas_mkt", Inputs(spark, small).manifest_retained().schema)
    assert spark_rows(published) == spark_rows(Inputs(spark, small).manifest_retained())


def test_audit_compares_rows_only_with_a_target_that_has_some(spark):
    run, schema = dt.datetime(2026, 10, 20, 16, 30), "k int, v string"
    new = spark.createDataFrame([(1, None), (1, None), (2, "x"), (None, None)], schema)
    old = spark.createDataFrame([(1, None), (3, "x"), (3, "x")], schema)

    def audit(written, target):
        return Y.audit_of_copies(written, target, Y.check_guard(written, target), "t", run)

    def counts(row):
        return row["tabela"], row["total_origem"], row["inseridos"], row["removidos"]

    first, later = audit(new, new.limit(0)), audit(new, old)
    assert counts(first.first()) == ("t", 4, 4, 0) and counts(later.first()) == ("t", 4, 2, 2)
    assert counts(audit(new.limit(0), new.limit(0)).first()) == ("t", 0, 0, 0)
    assert first.dtypes == later.dtypes
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (first, later)]
    assert ["Exchange" in plan for plan in plans] == [False, True]


def test_text_snapshot_keeps_previous_copy_on_empty_read(spark, small):
    prev = spark.createDataFrame([("1", "a")], "id string, seller string")
    empty = spark.createDataFrame([], "id bigint, seller string")
    assert Y.text_snapshot(empty, prev).collect() == prev.collect()
    fresh = spark.createDataFrame([(2, "b")], "id bigint, seller string")
    assert [tuple(r) for r in Y.text_snapshot(fresh, prev).collect()] == [("2", "b")]
