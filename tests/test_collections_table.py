"""The collections table: its three sources, and refreshes that add nothing."""

import pytest

from rastro.plans import workflow
from tests.compare import spark_rows


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refresh_enters_documents_and_sheet_collections_once(spark, data_root, folder, tmp_path):
    tables, table = f"{data_root}/{folder}", str(tmp_path / "t")
    first = workflow.refresh_collections(spark, tables, table)
    rows = first.collect()
    state = {r["id"]: r["status_cd"] for r in workflow.status_replay(spark, tables).collect()}
    released = {r["id"]: r["liberado"] for r in workflow.release_flags(spark, tables).collect()}
    assert {r["id"]: (r["status_cd"], r["liberado"]) for r in rows if r["id"] is not None} == {k: (state[k], released[k]) for k in state}
    documents = sorted((r["cte"], r["seller"]) for r in workflow.new_doc_candidates(spark, tables).collect())
    assert sorted((r["cte"], r["seller"]) for r in rows if r["origem"] == "cte" and r["id"] is None) == documents
    accepted = {r["ncoleta"] for r in workflow.release_from_sheet(spark, tables).collect() if r["aceito"]}
    from_sheet = [r for r in rows if r["origem"] == "planilha" and r["id"] is None]
    assert {r["ncoleta"] for r in from_sheet} <= accepted and all(r["liberado"] for r in from_sheet)
    assert spark_rows(workflow.refresh_collections(spark, tables, table)) == spark_rows(first)


def test_steps_one_after_the_other(spark, small, tmp_path):
    apart, at_once = str(tmp_path / "a"), str(tmp_path / "b")
    workflow.refresh_collections(spark, small, apart, released=False)
    assert spark_rows(workflow.refresh_collections(spark, small, apart, documents=False)) == spark_rows(
        workflow.refresh_collections(spark, small, at_once))
