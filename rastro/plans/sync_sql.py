"""Check SQL (DuckDB dialect) for the sync requests, used by the tests.

Defaults: as of 2026-10-20, run instant 2026-10-20 16:30 UTC, refresh stamp
2026-10-20 12:30 in UTC-4, first run against empty published targets.
"""

from __future__ import annotations

from rastro.plans.build_sql import (CARRIER_DOC_INGEST, ROLLING_RETENTION, SCAN_DISTINCT, SHEET_COLLECTIONS,
                                    UNIFIED_BASE)
from rastro.plans.indicators_sql import (CANCEL_FOLD, COLLECTIONS_MONTHLY, KPI_SELLER_MONTH, LEAD_TIME_WEEKLY,
                                         ORDER_LEAD_MONTHLY, ORDER_ROLLUP)

_MIRROR = "SELECT * FROM manifest_mirror"

HASH_DIFF_SYNC = f"""
SELECT 'insert' AS op, * FROM (({SCAN_DISTINCT}) EXCEPT ({_MIRROR})) a
UNION ALL
SELECT 'delete' AS op, * FROM (({_MIRROR}) EXCEPT ({SCAN_DISTINCT})) b"""

SHRINK_GUARD = f"""
SELECT s.n AS n_source, t.n AS n_target, (t.n > 0 AND s.n < 0.5 * t.n) AS abort
FROM (SELECT count(*) AS n FROM ({ROLLING_RETENTION}) r) s, (SELECT count(*) AS n FROM manifest_mirror) t"""

MANIFEST_SYNC = f"""
SELECT 'insert' AS op, * FROM (({ROLLING_RETENTION}) EXCEPT ({_MIRROR})) a
UNION ALL
SELECT 'delete' AS op, * FROM (({_MIRROR}) EXCEPT ({ROLLING_RETENTION})) b"""

_RUN = "TIMESTAMPTZ '2026-10-20 16:30:00+00'"

SYNC_AUDIT = f"""
SELECT 'entregas_mkt' AS tabela, (SELECT count(*) FROM ({ROLLING_RETENTION}) r) AS total_origem,
  (SELECT count(*) FROM ({MANIFEST_SYNC}) c WHERE op = 'insert') AS inseridos,
  (SELECT count(*) FROM ({MANIFEST_SYNC}) c WHERE op = 'delete') AS removidos,
  {_RUN} AS executado_em"""

SNAPSHOT_COPY = """
SELECT *, TIMESTAMPTZ '2026-10-20 12:30:00-04' AS atualizado_em FROM portal_collections"""

TEXT_SNAPSHOT = """
SELECT CAST(id AS VARCHAR) AS id, seller, transportadora, nota_fiscal, cte, data_coleta, data_cte, entrega_cd,
  status_etapa, CAST(liberado_cd AS VARCHAR) AS liberado_cd, criado_em, liberado_em, visto_cd_em, status_cd,
  coletado_em, recebido_em, confirmado_por, origem, ncoleta
FROM portal_collections"""

LAST_SYNC_STATUS = """
SELECT tabela, max(TRY_CAST(executado_em AS TIMESTAMPTZ)) AS last_run FROM sync_runs GROUP BY tabela"""

READY_SOURCE = f"""
SELECT CASE WHEN EXISTS (SELECT 1 FROM sync_runs WHERE tabela = 'base_geral') THEN 'base_geral'
            ELSE 'entregas_mkt' END AS source,
  CASE WHEN EXISTS (SELECT 1 FROM sync_runs WHERE tabela = 'base_geral')
       THEN (SELECT count(*) FROM ({UNIFIED_BASE}) b) ELSE (SELECT count(*) FROM ({ROLLING_RETENTION}) r) END
    AS n_rows"""


def _first_load(table: str, content: str) -> str:
    return (f"SELECT '{table}' AS tabela, count(*) AS total_origem, count(*) AS inseridos, 0 AS removidos, "
            f"{_RUN} AS executado_em FROM ({content}) x")


SCHEDULED_BUILD_AND_SYNC = f"""
SELECT * FROM ({SYNC_AUDIT}) m
UNION ALL {_first_load('tracking_aereo', 'SELECT DISTINCT * FROM air_tracking')}
UNION ALL {_first_load('ctes_aereo', CARRIER_DOC_INGEST)}
UNION ALL {_first_load('base_geral', UNIFIED_BASE)}
UNION ALL {_first_load('coletas_planilha', SHEET_COLLECTIONS)}"""

KPI_REFRESH = f"""
SELECT 'order_rollup' AS tabela, (SELECT count(*) FROM ({ORDER_ROLLUP}) a) AS linhas
UNION ALL SELECT 'kpi_seller_month', (SELECT count(*) FROM ({KPI_SELLER_MONTH}) b)
UNION ALL SELECT 'lead_time_weekly', (SELECT count(*) FROM ({LEAD_TIME_WEEKLY}) c)
UNION ALL SELECT 'collections_monthly', (SELECT count(*) FROM ({COLLECTIONS_MONTHLY}) d)
UNION ALL SELECT 'order_lead_monthly', (SELECT count(*) FROM ({ORDER_LEAD_MONTHLY}) e)"""

BASE_MONTH_REFRESH = f"""
WITH both_versions AS (
  SELECT to_json(a)::VARCHAR AS line, dt_pedido, 1 AS n, 0 AS o FROM ({UNIFIED_BASE}) a
  UNION ALL
  SELECT to_json(b)::VARCHAR, dt_pedido, 0, 1 FROM ({UNIFIED_BASE.replace("manifest_lines", "manifest_mirror")}) b),
lines AS (SELECT strftime(dt_pedido, '%Y-%m') AS mes, sum(n) AS n, sum(o) AS o FROM both_versions GROUP BY line, dt_pedido)
SELECT mes, CAST(sum(n) AS BIGINT) AS linhas, CAST(sum(greatest(n - o, 0)) AS BIGINT) AS inseridas,
  CAST(sum(greatest(o - n, 0)) AS BIGINT) AS removidas, sum(abs(n - o)) > 0 AS regravado
FROM lines GROUP BY mes"""

_STAMP = "TIMESTAMPTZ '2026-10-20 16:30:00+00'"

COMPANY_COPIES = f"""
SELECT * FROM (
  SELECT 'base_geral' AS tabela, count(*) AS linhas, {_STAMP} AS atualizado_em FROM ({UNIFIED_BASE}) a
  UNION ALL SELECT 'coletas_planilha', count(*), {_STAMP} FROM ({SHEET_COLLECTIONS}) b
  UNION ALL SELECT 'ctes_aereo', count(*), {_STAMP} FROM ({CARRIER_DOC_INGEST}) c
  UNION ALL SELECT 'agendamentos', count(*), {_STAMP} FROM portal_collections HAVING count(*) > 0
  UNION ALL SELECT 'pedidos_cancelados', count(*), {_STAMP} FROM ({CANCEL_FOLD}) e HAVING count(*) > 0) x"""
