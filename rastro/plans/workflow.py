"""Warehouse collections requests over the portal tables, the sheet and the
air documents."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rastro.operators import commands as M
from rastro.operators import sync as Y
from rastro.operators import workflow as W
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from rastro.session import fresh_root
from rastro.sources import tables as T

NEW_DOC_DAYS = 7


def _portal(i: Inputs) -> DataFrame:
    return i.table(T.PORTAL_COLLECTIONS)


def status_replay(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Warehouse status of each collection after replaying its commands."""
    i = Inputs(spark, base_dir, params)
    return M.status_replay(_portal(i), i.table(T.PORTAL_COMMANDS))


def release_flags(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Release state of each collection after replaying its commands."""
    i = Inputs(spark, base_dir, params)
    return M.release_flags(_portal(i), i.table(T.PORTAL_COMMANDS))


def pending_count(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Released collections still pending at the warehouse."""
    return W.pending_count(_portal(Inputs(spark, base_dir, params)))


def priority_sort(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The warehouse work list in priority order (first 1000)."""
    return W.priority_sort(_portal(Inputs(spark, base_dir, params)))


def latest_n(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The three newest collections."""
    return W.latest_n(_portal(Inputs(spark, base_dir, params)))


def collections_search(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Collections of the period matched by text."""
    i = Inputs(spark, base_dir, params)
    return W.collections_search(_portal(i), i.params.collections_from, i.params.collections_to,
                                i.params.collections_text)


def insert_once(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sheet collections offered as new requests: accepted unless already known."""
    i = Inputs(spark, base_dir, params)
    return W.insert_once(i.sheet_collections().select("linha", "ncoleta"), _portal(i))


def not_in_portal(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Air collections on their way per the sheet that the portal does not know."""
    i = Inputs(spark, base_dir, params)
    return W.not_in_portal(i.sheet_collections(), _portal(i)).select(
        "ncoleta", "linha", "fornecedor", "cte", "data_coleta")


def release_from_sheet(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Decisions on releasing sheet collections; accepted ones are entered in a fresh collections table."""
    i = Inputs(spark, base_dir, params)
    sheet = i.sheet_collections()
    refresh_collections(spark, base_dir, fresh_root(spark, "collections"), params, documents=False)
    return W.release_from_sheet(sheet, W.not_in_portal(sheet, _portal(i)))


def in_transit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Loads on their way per the sheet, with the latest sheet sync time."""
    i = Inputs(spark, base_dir, params)
    return W.in_transit(i.sheet_collections(), i.table(T.SYNC_RUNS))


def _lookup(i: Inputs) -> DataFrame:
    return W.priority_lookup(_portal(i), i.sheet_collections(), i.sheet_invoice_rows(), i.sellers)


def priority_lookup(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Sheet line attached to each portal collection, with the rule that found it."""
    return _lookup(Inputs(spark, base_dir, params))


def receipt_vs_plan(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Receipt day against the sheet appointment for received collections."""
    i = Inputs(spark, base_dir, params)
    return W.receipt_vs_plan(_portal(i), _lookup(i))


def workflow_list(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The work list with appointment and air-document invoices."""
    i = Inputs(spark, base_dir, params)
    portal = _portal(i)
    return W.workflow_list(W.priority_sort(portal), portal, _lookup(i), i.carrier_docs())


def superseded_docs(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Air documents not replaced by a later one with the same invoices."""
    return W.superseded_docs(Inputs(spark, base_dir, params).carrier_docs())


def _candidates(i: Inputs, portal: DataFrame) -> DataFrame:
    since = i.params.today - dt.timedelta(days=NEW_DOC_DAYS)
    return W.new_doc_candidates(W.superseded_docs(i.carrier_docs()), portal, i.sheet_collections(), since)


def new_doc_candidates(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Recent air documents that should be collections; they are entered as blocked ones in a fresh collections table."""
    i = Inputs(spark, base_dir, params)
    refresh_collections(spark, base_dir, fresh_root(spark, "collections"), params, released=False)
    return _candidates(i, _portal(i))


def refresh_collections(spark: SparkSession, base_dir: str, table_dir: str, params: RunParams | None = None,
                        documents: bool = True, released: bool = True) -> DataFrame:
    """Bring the collections table published in ``table_dir`` up to date and return it.

    The portal's collections get the state that their commands lead to. New air documents enter as blocked collections, then
    sheet collections on their way as released ones, unless a document has their number or document. What earlier runs
    entered stays until the portal has it, so a second run adds nothing."""
    i = Inputs(spark, base_dir, params)
    portal = _portal(i)
    before = Y.read_published(spark, table_dir, StructType.fromDDL(W.COLLECTION))
    entered = W.without_known(before.where("id is null"), portal)
    known = portal.select("ncoleta", "cte").unionByName(entered.select("ncoleta", "cte"))
    content = W.portal_rows(portal, M.workflow_replay(portal, i.table(T.PORTAL_COMMANDS))).unionByName(entered)
    blocked = W.blocked_rows(_candidates(i, known))
    if documents:
        content = content.unionByName(blocked)
    if released:
        rows = W.released_rows(W.not_in_portal(i.sheet_collections(), known), i.sellers)
        content = content.unionByName(W.without_known(rows, blocked) if documents else rows)
    return Y.publish(content, table_dir, uuid.uuid4().hex)


def portal_table_refresh(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The collections table after a refresh from the portal, the air documents and the sheet, in a fresh folder."""
    return refresh_collections(spark, base_dir, fresh_root(spark, "collections"), params)


def invoice_suggestion(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Pre-fill of every portal collection's typed invoice list."""
    i = Inputs(spark, base_dir, params)
    requests = _portal(i).select("id", "nota_fiscal").withColumnRenamed("nota_fiscal", "notas")
    return W.invoice_suggestion(requests, i.sheet_collections(), i.unified_base())
