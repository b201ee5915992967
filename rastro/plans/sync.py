"""Sync requests: change sets, guard, audit, copies and the scheduled run.

Requests that publish write under a folder given by the caller; the
registered forms that take only the tables folder publish into a fresh
folder under the session's shared checkpoint folder, which is what a first
run against empty targets looks like.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rastro.functions import dates as D
from rastro.llm.tables import stored
from rastro.operators import ingest
from rastro.operators import orders as O
from rastro.operators import parts
from rastro.operators import sync as Y
from rastro.operators import unify
from rastro.plans.inputs import Inputs
from rastro.plans.params import RunParams
from rastro.session import fresh_root
from rastro.sources import tables as T

PORTAL_COPY_DESCRIPTION = "Portal collections copy: lower-case names, refreshed by the scheduled run."


def hash_diff_sync(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Change set between today's distinct manifest and the published mirror."""
    i = Inputs(spark, base_dir, params)
    return Y.change_set(i.manifest_distinct(), T.read_manifest(spark, base_dir, T.MANIFEST_MIRROR))


def shrink_guard(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Whether the manifest sync must abort for a shrunken source."""
    i = Inputs(spark, base_dir, params)
    return Y.shrink_guard(i.manifest_retained(), T.read_manifest(spark, base_dir, T.MANIFEST_MIRROR))


AUDIT = "tabela string, total_origem bigint, inseridos bigint, removidos bigint, executado_em timestamp"


def run_manifest_sync(spark: SparkSession, base_dir: str, publish_root: str,
                      params: RunParams | None = None) -> tuple[DataFrame, DataFrame]:
    """Publish the retained manifest and log the run; returns the change set against the copy before and the audit row.

    That copy is the version published here last, and before the first one the manifest's mirror, so a second run on the same
    feed changes nothing. The content is written once; guard, change set and audit read the written version.
    ``ShrinkGuardError`` is raised before anything becomes current when the source shrank."""
    i = Inputs(spark, base_dir, params)
    table_dir, version = f"{publish_root.rstrip('/')}/entregas_mkt", uuid.uuid4().hex
    target = (Y.read_published(spark, table_dir, i.manifest_retained().schema) if Y.current_version(spark, table_dir)
              else T.read_manifest(spark, base_dir, T.MANIFEST_MIRROR))
    source = Y.write_version(i.manifest_retained(), table_dir, version)
    Y.check_guard(source, target, "entregas_mkt")
    changes = Y.change_set(source, target)
    audit = log_run(Y.audit_row(changes, source, "entregas_mkt", i.params.run_time), publish_root, version)
    Y.make_current(spark, table_dir, version)
    return changes, audit


def log_run(audit: DataFrame, publish_root: str, version: str) -> DataFrame:
    """Append audit rows to the run log and return them as written."""
    path = f"{publish_root.rstrip('/')}/sync_log/run={version}"
    audit.coalesce(1).write.mode("append").parquet(path)
    return audit.sparkSession.read.schema(AUDIT).parquet(path)


def manifest_sync(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Change set of the retained manifest against the published mirror, after publishing it to a fresh folder."""
    return run_manifest_sync(spark, base_dir, fresh_root(spark, "manifest"), params)[0]


def sync_audit(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Audit row of the manifest sync, as appended to the run log."""
    return run_manifest_sync(spark, base_dir, fresh_root(spark, "manifest"), params)[1]


def publish_snapshot_copy(spark: SparkSession, base_dir: str, out_dir: str,
                          params: RunParams | None = None) -> DataFrame:
    """Write the portal collections with lower-case names and the refresh stamp as a new version, which has its
    own schema and description, and return it as written."""
    i = Inputs(spark, base_dir, params)
    copy = Y.stamp_copy(i.table(T.PORTAL_COLLECTIONS), i.params.refresh_stamp)
    return Y.publish(copy, out_dir, uuid.uuid4().hex, PORTAL_COPY_DESCRIPTION)


def snapshot_copy(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The portal collections' copy, published to a fresh folder."""
    return publish_snapshot_copy(spark, base_dir, f"{fresh_root(spark, 'portal')}/coletas", params)


COPIES = {
    "base_geral": "Order lines with unified stage dates, carriers and documents.",
    "coletas_planilha": "Typed lines of the collections sheet.",
    "ctes_aereo": "Air carrier documents with their invoices.",
    "agendamentos": "Collections of the portal, as text.",
    "pedidos_cancelados": "Purchase orders cancelled by hand, as text.",
}


def run_company_copies(spark: SparkSession, base_dir: str, publish_root: str, params: RunParams | None = None) -> DataFrame:
    """Renew the company's own copies under ``publish_root``; one row per copy written: tabela, linhas, atualizado_em.

    Each copy has the rows and columns of its source and the refresh stamp, and a description. It becomes current as soon as it is
    written, so a failure leaves the copies before it renewed. The two copies of portal tables are text; an empty
    source leaves the earlier copy as it is."""
    i = Inputs(spark, base_dir, params)
    sources = {"base_geral": i.unified_base, "coletas_planilha": i.sheet_collections, "ctes_aereo": i.carrier_docs,
               "agendamentos": lambda: Y.as_text(i.table(T.PORTAL_COLLECTIONS)), "pedidos_cancelados": lambda: Y.as_text(i.cancelled())}
    sizes = []
    for name, description in COPIES.items():
        source = sources[name]()
        if name in ("agendamentos", "pedidos_cancelados") and source.isEmpty():
            continue
        copy = Y.publish(Y.stamp_copy(source, i.params.refresh_stamp), f"{publish_root}/{name}", uuid.uuid4().hex, description)
        sizes.append((name, copy.count()))
    return spark.createDataFrame(sizes, "tabela string, linhas bigint").withColumn(
        "atualizado_em", F.lit(i.params.refresh_stamp).cast("timestamp"))


def company_copies(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The company's own copies, written to a fresh folder."""
    return run_company_copies(spark, base_dir, fresh_root(spark, "copies"), params)


def text_snapshot(spark: SparkSession, base_dir: str, params: RunParams | None = None,
                  previous_dir: str | None = None) -> DataFrame:
    """The portal collections as text columns; an empty read keeps the previous copy."""
    i = Inputs(spark, base_dir, params)
    previous = spark.read.parquet(previous_dir) if previous_dir else None
    return Y.text_snapshot(i.table(T.PORTAL_COLLECTIONS), previous)


def last_sync_status(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Latest valid run instant per synced table."""
    runs = Inputs(spark, base_dir, params).table(T.SYNC_RUNS)
    return runs.groupBy("tabela").agg(F.max(D.parse_instant("executado_em")).alias("last_run"))


def ready_source(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Which order table answers the portal, and its size: the unified base
    once the run log shows it loaded, else the retained manifest."""
    i = Inputs(spark, base_dir, params)
    loaded = not i.table(T.SYNC_RUNS).where(F.col("tabela") == "base_geral").isEmpty()
    name, rows = ("base_geral", i.unified_base()) if loaded else ("entregas_mkt", i.manifest_retained())
    return rows.agg(F.count(F.lit(1)).alias("n_rows")).select(F.lit(name).alias("source"), "n_rows")


# -- the base by order month ---------------------------------------------------------

def run_base_month_refresh(spark: SparkSession, base_dir: str, table_dir: str,
                           params: RunParams | None = None) -> DataFrame:
    """Bring the base published by order month up to date; only months whose rows changed are written again.

    Returns a row per month, old or new: mes, linhas, inseridas, removidas, regravado. Before the first refresh the base is
    published as the previous run had it, from the manifest's mirror, and both bases take what the other feeds know of an
    invoice from one stored table. The new base is computed once and stored; the comparison and the changed months read that."""
    i = Inputs(spark, base_dir, replace(params or RunParams(), published_dir=None))
    month, known = D.month_key("dt_pedido"), i.known_by_invoice()
    if not parts.folders(spark, table_dir)[0]:
        known = stored(known)
        before = ingest.rolling_retention(T.read_manifest(spark, base_dir, T.MANIFEST_MIRROR).distinct(), i.params.today)
        parts.replace_parts(unify.lines_with_known(before, known, i.sellers), table_dir, month, [])
    base = stored(unify.lines_with_known(i.manifest_retained(), known, i.sellers))
    report = spark.createDataFrame(
        parts.pairing(base, parts.read_parts(spark, table_dir, base.schema), month).collect(),
        "mes string, linhas bigint, inseridas bigint, removidas bigint")
    report = report.withColumn("regravado", F.col("inseridas") + F.col("removidas") > 0)
    changed = [r["mes"] for r in report.where("regravado").collect()]
    if changed:
        first_days = [dt.date.fromisoformat(f"{mes}-01") for mes in changed if mes]
        in_changed = F.trunc("dt_pedido", "month").isin(first_days) | (F.col("dt_pedido").isNull() & F.lit(None in changed))
        parts.replace_parts(base.where(in_changed), table_dir, month, changed)
    return report


def base_month_refresh(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """What the refresh of the base by order month changed, in a fresh folder."""
    return run_base_month_refresh(spark, base_dir, f"{fresh_root(spark, 'base')}/base_geral", params)


# -- the scheduled run ------------------------------------------------------------

def run_scheduled_sync(spark: SparkSession, base_dir: str, publish_root: str,
                       params: RunParams | None = None, seed_manifest: bool = True) -> DataFrame:
    """Refresh every published table in order and log one audit row each.

    Order: entregas_mkt (retained distinct manifest), tracking_aereo
    (distinct tracking rows), ctes_aereo (air documents), base_geral
    (unified base, partitioned by order month), coletas_planilha (typed sheet). Each table is written once; its guard and
    audit read the written version, and the base is built from the written manifest. A table becomes current
    and its audit row is logged before the next one starts, so a later failure (a sheet without its
    invoice column, say) leaves the earlier tables published and logged. Each table's
    target is its current version (the manifest's first target is the published mirror); a table
    whose shrink guard trips keeps its version and has no audit row. Returns this run's audit rows.
    """
    root = publish_root.rstrip("/")
    i = Inputs(spark, base_dir, replace(params or RunParams(), published_dir=None))
    version = f"{i.params.run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    contents = [
        ("entregas_mkt", i.manifest_retained),
        ("tracking_aereo", lambda: i.table(T.TRACKING).distinct()),
        ("ctes_aereo", i.carrier_docs),
        ("base_geral", lambda: unify.by_month(i.unified_base())),
        ("coletas_planilha", i.sheet_collections),
    ]
    for table, build in contents:
        table_dir, content = f"{root}/{table}", build()
        first = table == "entregas_mkt" and seed_manifest and Y.current_version(spark, table_dir) is None
        target = (T.read_manifest(spark, base_dir, T.MANIFEST_MIRROR) if first
                  else Y.read_published(spark, table_dir, content.schema))
        written = Y.write_version(content, table_dir, version,
                                  partition_by=[unify.MONTH] if table == "base_geral" else None)
        if table == "entregas_mkt":
            i.use_manifest(written)
        try:
            sizes = Y.check_guard(written, target, table)
        except Y.ShrinkGuardError:
            continue
        Y.make_current(spark, table_dir, version)
        log_run(Y.audit_of_copies(written, target, sizes, table, i.params.run_time), root, version)
    return Y.read_if_written(spark, f"{root}/sync_log/run={version}", AUDIT)


def scheduled_build_and_sync(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """The twice-daily run against fresh (empty) published targets."""
    return run_scheduled_sync(spark, base_dir, fresh_root(spark, "published"), params)


# -- precomputed indicator tables ----------------------------------------------------

def run_kpi_refresh(spark: SparkSession, base_dir: str, out_root: str,
                    params: RunParams | None = None) -> DataFrame:
    """Write the year's indicator tables as new versions, partitioned by
    order month where they have one, and return their row counts."""
    from rastro.operators import collections as C

    i = Inputs(spark, base_dir, params)
    lo, hi = O.year_bounds(i.params.year)
    orders = O.order_rollup(i.order_lines(lo, hi)).withColumn(
        "mes", D.month_key("dt_pedido"))
    wlo, whi = O.weekly_window(i.params.today)
    weekly = O.lead_time_weekly(O.order_rollup(i.order_lines(wlo, whi)))
    sheet = C.first_per_collection_day(
        i.sheet_collections().where(F.col("data_coleta").between(F.lit(lo), F.lit(hi))))
    version = f"{i.params.run_time:%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
    root, rows = out_root.rstrip("/"), []

    def write(name: str, table: DataFrame, by: list[str] | None) -> DataFrame:
        written = Y.publish(table, f"{root}/{name}", version, partition_by=by)
        rows.append((name, written.count()))
        return written

    # the year's orders are formed once; what follows from them reads the written table
    orders = write("order_rollup", orders, ["mes"])
    write("kpi_seller_month", O.kpi_seller_month(orders), ["mes"])
    write("order_lead_monthly", O.order_lead_monthly(orders), ["mes"])
    write("lead_time_weekly", weekly, None)
    write("collections_monthly", C.collections_monthly(sheet), ["mes"])
    return spark.createDataFrame(rows, "tabela string, linhas bigint")


def kpi_refresh(spark: SparkSession, base_dir: str, params: RunParams | None = None) -> DataFrame:
    """Materialise the indicator tables into a fresh folder and report their sizes."""
    return run_kpi_refresh(spark, base_dir, fresh_root(spark, "indicators"), params)
