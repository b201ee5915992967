"""Check SQL (DuckDB dialect) for the indicator requests, used by the tests.

Same results as ``indicators.py`` for the default ``RunParams`` (year 2026,
month 2026-09, as of 2026-10-20), written independently over the input tables.
"""

from __future__ import annotations

from rastro.plans.build_sql import SHEET_COLLECTIONS, UNIFIED_BASE

_ROLLUP_COLS = """max(n_fornecedor) AS seller, max(uf) AS uf, max(dt_pedido) AS dt_pedido, max(emissao) AS emissao,
  max(emissao_cte) AS emissao_cte, max(data_coleta) AS data_coleta, max(data_embarque) AS data_embarque,
  max(data_entrega) AS data_entrega, max(dt_faturamento) AS dt_faturamento, max(dt_entrega) AS dt_entrega,
  upper(trim(max(no_prazo))) AS status"""


def _orders(lo: str, hi: str, extra: str = "") -> str:
    return f"""
SELECT pedido, {_ROLLUP_COLS}{extra}
FROM ({UNIFIED_BASE}) b
WHERE pedido IS NOT NULL AND dt_pedido BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY pedido"""


ORDER_ROLLUP = _orders("2026-01-01", "2026-12-31")

KPI_SELLER_MONTH = f"""
SELECT seller, strftime(dt_pedido, '%Y-%m') AS mes, count(*) AS pedidos,
  count(*) FILTER (WHERE status = 'NO PRAZO') AS no_prazo,
  count(*) FILTER (WHERE status = 'FORA DO PRAZO') AS fora_prazo,
  count(*) FILTER (WHERE status = 'SEM ENTREGA') AS sem_entrega,
  sum(CASE WHEN d_pcd >= 0 THEN d_pcd END) AS soma_pcd, count(CASE WHEN d_pcd >= 0 THEN 1 END) AS n_pcd,
  sum(CASE WHEN d_ent >= 0 THEN d_ent END) AS soma_ent, count(CASE WHEN d_ent >= 0 THEN 1 END) AS n_ent,
  sum(CASE WHEN d_cd >= 0 THEN d_cd END) AS soma_cd, count(CASE WHEN d_cd >= 0 THEN 1 END) AS n_cd
FROM (
  SELECT *, data_entrega - dt_pedido AS d_pcd, dt_entrega - dt_pedido AS d_ent, data_entrega - data_coleta AS d_cd
  FROM ({ORDER_ROLLUP}) o
) x
GROUP BY seller, strftime(dt_pedido, '%Y-%m')"""

KPI_TOTALS = f"""
SELECT CASE WHEN grouping(seller) = 1 THEN NULL ELSE seller END AS seller,
  sum(pedidos) AS pedidos, sum(no_prazo) AS no_prazo, sum(fora_prazo) AS fora_prazo,
  sum(sem_entrega) AS sem_entrega,
  CASE WHEN sum(n_pcd) > 0 THEN sum(soma_pcd) / sum(n_pcd) END AS media_pcd,
  CASE WHEN sum(n_ent) > 0 THEN sum(soma_ent) / sum(n_ent) END AS media_ent,
  CASE WHEN sum(n_cd) > 0 THEN sum(soma_cd) / sum(n_cd) END AS media_cd,
  CASE WHEN sum(no_prazo) + sum(fora_prazo) > 0
       THEN 100.0 * sum(no_prazo) / (sum(no_prazo) + sum(fora_prazo)) END AS pct_no_prazo
FROM ({KPI_SELLER_MONTH}) g
GROUP BY ROLLUP (seller)"""

_PAIRS = [
    ("pedido_nf", "dt_pedido", "emissao"),
    ("nf_cte", "emissao", "emissao_cte"),
    ("cte_embarque", "emissao_cte", "data_embarque"),
    ("embarque_cd", "data_embarque", "data_entrega"),
    ("cd_faturamento", "data_entrega", "dt_faturamento"),
    ("faturamento_cliente", "dt_faturamento", "dt_entrega"),
    ("total", "dt_pedido", "dt_entrega"),
]


def _pair_cols() -> str:
    cols = []
    for n, a, b in _PAIRS:
        d = f"CASE WHEN {b} - {a} >= 0 THEN {b} - {a} END"
        cols.append(f"avg({d}) AS {n}_media, count({d}) AS {n}_n")
    return ",\n  ".join(cols)


LEAD_TIME_WEEKLY = f"""
SELECT CAST(date_trunc('week', dt_pedido) AS DATE) AS semana, count(*) AS pedidos,
  {_pair_cols()}
FROM ({_orders("2026-09-14", "2026-10-20")}) o
GROUP BY CAST(date_trunc('week', dt_pedido) AS DATE)"""

ISO_WEEK_LABEL = f"""
SELECT semana, 'W' || CAST(weekofyear(semana) AS VARCHAR) AS rotulo FROM ({LEAD_TIME_WEEKLY}) w"""

CANCEL_FOLD = """
SELECT pedido_compra, usuario AS cancelado_por, ts AS cancelado_em
FROM (
  SELECT *, row_number() OVER (PARTITION BY pedido_compra ORDER BY ts DESC, command_id DESC) AS rn
  FROM cancel_commands WHERE lower(trim(action)) IN ('cancelar', 'desfazer')
) c WHERE rn = 1 AND lower(trim(action)) = 'cancelar'"""


def _stage_rows() -> str:
    parts = []
    for n, a, b in _PAIRS:
        d = f"CASE WHEN {b} - {a} >= 0 THEN {b} - {a} END"
        parts.append(f"SELECT '{n}' AS etapa, avg({d}) AS media, count({d}) AS n FROM o")
    return "\nUNION ALL ".join(parts)


STAGE_AVERAGES = f"""
WITH o AS (
  SELECT * FROM ({_orders("2026-09-01", "2026-09-30", ", max(pedido_compra) AS pedido_compra")}) x
  WHERE pedido_compra IS NULL OR pedido_compra NOT IN (SELECT pedido_compra FROM ({CANCEL_FOLD}) c)
)
{_stage_rows()}"""

ORDER_LEAD_MONTHLY = f"""
SELECT strftime(dt_pedido, '%Y-%m') AS mes,
  avg(CASE WHEN dt_entrega - dt_pedido >= 0 THEN dt_entrega - dt_pedido END) AS lead_time_cliente,
  count(CASE WHEN dt_entrega - dt_pedido >= 0 THEN 1 END) AS pedidos
FROM ({ORDER_ROLLUP}) o
GROUP BY strftime(dt_pedido, '%Y-%m')"""

DISTINCT_VALUES = f"""
WITH b AS ({UNIFIED_BASE})
SELECT DISTINCT 'seller' AS campo, n_fornecedor AS valor FROM b WHERE trim(n_fornecedor) <> ''
UNION SELECT DISTINCT 'transportadora', transportadora FROM b WHERE trim(transportadora) <> ''
UNION SELECT DISTINCT 'uf', uf FROM b WHERE trim(uf) <> ''"""

FIRST_PER_COLLECTION_DAY = f"""
SELECT ncoleta, data_coleta, min(linha) AS linha FROM ({SHEET_COLLECTIONS}) s GROUP BY ncoleta, data_coleta"""

_FIRST_2026 = f"""
SELECT * FROM (
  SELECT *, row_number() OVER (PARTITION BY ncoleta, data_coleta ORDER BY linha) AS rn
  FROM ({SHEET_COLLECTIONS}) s WHERE data_coleta BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
) f WHERE rn = 1"""

COLLECTIONS_MONTHLY = f"""
SELECT strftime(data_coleta, '%Y-%m') AS mes, count(DISTINCT ncoleta) AS coletas, sum(valor_nota) AS valor_total,
  avg(lead_time) AS lead_time
FROM ({_FIRST_2026}) f GROUP BY strftime(data_coleta, '%Y-%m')"""

COLLECTIONS_BY_ORIGIN = f"""
WITH f AS ({_FIRST_2026}), m AS (SELECT max(strftime(data_coleta, '%Y-%m')) AS mes FROM f)
SELECT origem, count(DISTINCT ncoleta) AS coletas, sum(valor_nota) AS valor_total, avg(lead_time) AS lead_time,
  (SELECT mes FROM m) AS mes
FROM f WHERE strftime(data_coleta, '%Y-%m') = (SELECT mes FROM m)
GROUP BY origem"""

COLLECTIONS_MONTH_LEAD = f"""
SELECT c.mes, c.coletas, c.valor_total, c.lead_time, o.lead_time_cliente,
  coalesce(o.pedidos, 0) AS pedidos_cliente
FROM ({COLLECTIONS_MONTHLY}) c LEFT JOIN ({ORDER_LEAD_MONTHLY}) o ON o.mes = c.mes"""

COLLECTIONS_SUMMARY = f"""
SELECT 'mensal' AS parte, mes AS grupo, coletas, valor_total, lead_time FROM ({COLLECTIONS_MONTH_LEAD}) a
UNION ALL
SELECT 'origem', origem, coletas, valor_total, lead_time FROM ({COLLECTIONS_BY_ORIGIN}) b"""

_CUBE_DATES = ", ".join(f"max({c}) AS {c}" for c in (
    "dt_pedido", "emissao", "emissao_cte", "data_coleta", "data_embarque", "data_entrega", "dt_faturamento", "dt_entrega"))

LEAD_TIME_CUBE = f"""
WITH b AS (SELECT * FROM ({UNIFIED_BASE}) u WHERE pedido IS NOT NULL AND dt_pedido IS NOT NULL),
choices AS (
  SELECT DISTINCT s.seller, u.uf
  FROM (SELECT n_fornecedor AS seller FROM b WHERE trim(n_fornecedor) <> '' UNION SELECT '') s,
       (SELECT uf FROM b WHERE trim(uf) <> '' UNION SELECT '') u),
o AS (
  SELECT c.seller, c.uf, b.pedido, {_CUBE_DATES.replace("max(", "max(b.")}
  FROM choices c JOIN b ON (c.seller = '' OR c.seller = b.n_fornecedor) AND (c.uf = '' OR c.uf = b.uf)
  GROUP BY c.seller, c.uf, b.pedido)
SELECT seller, uf, CAST(date_trunc('week', dt_pedido) AS DATE) AS semana, count(*) AS pedidos,
  {_pair_cols()}
FROM o GROUP BY seller, uf, CAST(date_trunc('week', dt_pedido) AS DATE)"""
