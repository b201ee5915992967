"""Command-log replays against a sequential fold, on odd tables and handmade logs."""

import datetime as dt

import pandas as pd

from rastro.operators import commands as M
from rastro.plans import workflow
from tests.fold_sequential import replay


def _ts(x):
    if x is None or pd.isna(x):
        return None
    return pd.Timestamp(x).to_pydatetime().replace(tzinfo=None)


def _check(spark, collections_pdf, commands_pdf, got_status, got_release):
    ref = replay(collections_pdf.to_dict("records"), commands_pdf.to_dict("records"))
    status = {r["id"]: r for r in got_status.collect()}
    release = {r["id"]: r for r in got_release.collect()}
    assert set(status) == set(ref)
    for cid, s in ref.items():
        g, r = status[cid], release[cid]
        assert (g["status_cd"], g["coletado_em"], g["recebido_em"], g["rejeitados"]) == (
            s["status"], _ts(s["coletado_em"]), _ts(s["recebido_em"]), s["rejected"]), cid
        assert (r["liberado"], r["liberado_em"], r["visto_cd_em"]) == (
            s["released"], _ts(s["liberado_em"]), _ts(s["visto_cd_em"])), cid


def test_replay_matches_sequential_fold_on_odd_tables(spark, odd):
    cols = pd.read_parquet(f"{odd}/portal_collections.parquet")
    cmds = pd.read_parquet(f"{odd}/portal_commands.parquet")
    cmds["ts"] = cmds["ts"].dt.tz_convert("UTC").dt.tz_localize(None)
    _check(spark, cols, cmds, workflow.status_replay(spark, odd), workflow.release_flags(spark, odd))


def test_replay_handmade_log(spark):
    t = dt.datetime(2026, 10, 1, 12, 0)
    cols = pd.DataFrame({"id": [1, 2, 3], "transportadora": ["AEROVALE CARGAS", "RAPIDO", None]})
    rows = [
        (1, t, 1, "liberar"), (2, t + dt.timedelta(minutes=5), 1, " Recebido"),   # from pending: sets both
        (3, t + dt.timedelta(minutes=3), 1, "visto"),                           # earlier ts, later id
        (4, t + dt.timedelta(hours=2), 1, "desfazer"), (5, t + dt.timedelta(hours=2), 1, "desfazer"),
        (6, t + dt.timedelta(hours=3), 1, "desfazer"),                          # nothing left to undo
        (7, t + dt.timedelta(days=2), 1, "arquivar"),                           # unknown word
        (7, t + dt.timedelta(days=2), 1, "arquivar"),                           # retried copy
        (8, t, 2, "liberar"), (9, t + dt.timedelta(minutes=1), 2, "coletado"),  # not the status carrier
        (10, t, 3, "visto"),                                                    # not released: no effect
    ]
    cmds = pd.DataFrame(rows, columns=["command_id", "ts", "collection_id", "command"])
    scols = spark.createDataFrame(cols)
    scmds = spark.createDataFrame(cmds.assign(usuario=None), "command_id bigint, ts timestamp, "
                                  "collection_id bigint, command string, usuario string")
    _check(spark, cols, cmds, M.status_replay(scols, scmds), M.release_flags(scols, scmds))


def test_cancel_fold_last_command_wins(spark):
    t = dt.datetime(2026, 10, 1)
    rows = [(1, t, 10, "u1", "cancelar"), (2, t + dt.timedelta(hours=1), 10, "u2", " Desfazer "),
            (3, t, 11, "u1", "cancelar"), (4, t - dt.timedelta(hours=1), 11, "u3", "desfazer"),
            (5, t, 12, "u1", "anotar"), (6, t, 13, "u4", "desfazer"), (7, t, 13, "u5", "cancelar")]
    df = spark.createDataFrame(rows, "command_id bigint, ts timestamp, pedido_compra bigint, usuario string, "
                                     "action string")
    got = {r["pedido_compra"]: r["cancelado_por"] for r in M.cancel_fold(df).collect()}
    # order 13: same ts, the greater command id wins
    assert got == {11: "u1", 13: "u5"}
