"""Plan shapes that matter at scale, checked with broadcasts disabled."""

from rastro.plans.inputs import Inputs


def test_unified_base_shuffles_the_manifest_once_for_one_join(spark, small):
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    old = {k: spark.conf.get(k) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        plan = Inputs(spark, small).unified_base()._jdf.queryExecution().executedPlan().toString()
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    # one exchange for the manifest's distinct, one to key it for the join, one for each of the four sources
    assert plan.count("Exchange hashpartitioning") == 6
    assert plan.count("SortMergeJoin") == 1


def test_scan_prunes_columns(spark, small):
    df = Inputs(spark, small).table("air_tracking").select("nfe_id", "cte").where("cte is not null")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<nfe_id:bigint,cte:string>" in plan
    assert "PushedFilters: [IsNotNull(cte)]" in plan
