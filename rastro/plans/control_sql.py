"""Check SQL (DuckDB dialect) for the order-control requests, used by the tests.

Defaults: as of 2026-10-20, month 2026-09, the priority-1 seller for the
late-invoice list.
"""

from __future__ import annotations

from rastro.plans.build_sql import UNIFIED_BASE
from rastro.plans.indicators_sql import CANCEL_FOLD

_PO_COLS = """max(n_fornecedor) AS seller, max(dt_pedido) AS dt_pedido,
  max(nullif(nota_fiscal_explode, '')) AS nota_fiscal, max(emissao) AS emissao, max(data_coleta) AS data_coleta,
  max(emissao_cte) AS emissao_cte, max(data_embarque) AS data_embarque, max(data_entrega) AS data_entrega,
  max(dt_faturamento) AS dt_faturamento, max(dt_entrega) AS dt_entrega, max(transportadora) AS transportadora,
  max(cte) AS cte"""

_NO_LATER = ("data_coleta IS NULL AND emissao_cte IS NULL AND data_embarque IS NULL AND data_entrega IS NULL "
             "AND dt_faturamento IS NULL AND dt_entrega IS NULL")


def _po(where: str) -> str:
    return f"""
SELECT pedido_compra, {_PO_COLS} FROM ({UNIFIED_BASE}) b
WHERE pedido_compra IS NOT NULL AND {where} GROUP BY pedido_compra"""


PO_CONTROL_SHEET = f"""
SELECT pedido_compra, seller, dt_pedido, nota_fiscal, emissao, data_coleta, emissao_cte, data_embarque,
  data_entrega, dt_faturamento, dt_entrega, transportadora, cte
FROM ({_po("dt_pedido BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'")}) p
ORDER BY dt_pedido DESC, pedido_compra DESC LIMIT 5000"""

_HOT_SELLER = "(SELECT display_name FROM seller_aliases ORDER BY priority, alias_id LIMIT 1)"

LATE_INVOICE_LIST = f"""
SELECT pedido_compra, dt_pedido FROM ({_po(
    f"dt_pedido BETWEEN DATE '2026-08-19' AND DATE '2026-10-18' AND n_fornecedor = {_HOT_SELLER}")}) p
WHERE nota_fiscal IS NULL AND emissao IS NULL
  AND pedido_compra NOT IN (SELECT pedido_compra FROM ({CANCEL_FOLD}) c)"""

INVOICED_NOT_COLLECTED = f"""
SELECT pedido_compra, seller, dt_pedido, emissao FROM ({_po("dt_pedido >= DATE '2026-08-19'")}) p
WHERE emissao <= DATE '2026-10-18' AND {_NO_LATER}"""

RECENT_ORDERS = f"""
SELECT pedido_compra, max(n_fornecedor) AS seller, max(dt_pedido) AS dt_pedido
FROM ({UNIFIED_BASE}) b
WHERE pedido_compra IS NOT NULL AND dt_pedido BETWEEN DATE '2026-10-13' AND DATE '2026-10-18'
GROUP BY pedido_compra"""

_CLASSIFIED = f"""
SELECT pedido_compra, dt_pedido,
  CASE WHEN pedido_compra IN (SELECT pedido_compra FROM ({CANCEL_FOLD}) c) THEN 'cancelado'
       WHEN dt_pedido IS NOT NULL AND dt_entrega IS NOT NULL AND dt_entrega >= dt_pedido THEN 'concluido'
       WHEN nota_fiscal IS NULL AND emissao IS NULL AND {_NO_LATER} AND DATE '2026-10-20' - dt_pedido > 7
         THEN 'cancelado_presumido'
       WHEN nota_fiscal IS NULL AND emissao IS NULL AND DATE '2026-10-20' - dt_pedido > 1 THEN 'aguardando_nf'
       ELSE 'aberto' END AS classe,
  (nota_fiscal IS NULL AND emissao IS NULL) AS sem_nf
FROM ({_po("true")}) p"""

ORDER_CLASSIFICATION = f"SELECT pedido_compra, dt_pedido, classe FROM ({_CLASSIFIED}) k"

CANCELLED_IN_MONTH = f"""
SELECT strftime(dt_pedido, '%Y-%m') AS mes, count(*) FILTER (WHERE classe = 'cancelado') AS manual,
  count(*) FILTER (WHERE classe = 'cancelado_presumido') AS presumido,
  count(*) FILTER (WHERE classe IN ('cancelado', 'cancelado_presumido')) AS total
FROM ({_CLASSIFIED}) k WHERE dt_pedido IS NOT NULL GROUP BY strftime(dt_pedido, '%Y-%m')"""

DAYS_WITHOUT_INVOICE = f"""
SELECT pedido_compra, dt_pedido, CAST(DATE '2026-10-20' - dt_pedido AS INTEGER) AS dias
FROM ({_CLASSIFIED}) k
WHERE classe IN ('aguardando_nf', 'cancelado_presumido', 'aberto') AND sem_nf AND dt_pedido IS NOT NULL"""

CANCEL_OVERLAY = f"""
SELECT p.pedido_compra, p.seller, p.dt_pedido, c.cancelado_por, c.cancelado_em
FROM ({PO_CONTROL_SHEET}) p LEFT JOIN ({CANCEL_FOLD}) c ON c.pedido_compra = p.pedido_compra"""

CONTROL_PANEL = f"""
SELECT 'mes' AS lista, pedido_compra, dt_pedido FROM ({CANCEL_OVERLAY}) a
UNION ALL SELECT 'sem_nf', pedido_compra, dt_pedido FROM ({LATE_INVOICE_LIST}) b
UNION ALL SELECT 'nao_coletado', pedido_compra, dt_pedido FROM ({INVOICED_NOT_COLLECTED}) c
  WHERE pedido_compra NOT IN (SELECT pedido_compra FROM ({CANCEL_FOLD}) x)
UNION ALL SELECT 'recentes', pedido_compra, dt_pedido FROM ({RECENT_ORDERS}) d
  WHERE pedido_compra NOT IN (SELECT pedido_compra FROM ({CANCEL_FOLD}) y)"""

CURRENT_STAGE = f"""
SELECT ordem, pedido_compra,
  CAST(CASE WHEN dt_entrega IS NOT NULL THEN 8 WHEN dt_faturamento IS NOT NULL THEN 7
       WHEN data_entrega IS NOT NULL THEN 6 WHEN data_embarque IS NOT NULL THEN 5
       WHEN emissao_cte IS NOT NULL THEN 4 WHEN data_coleta IS NOT NULL THEN 3
       WHEN emissao IS NOT NULL THEN 2 WHEN dt_pedido IS NOT NULL THEN 1 ELSE 0 END AS INTEGER) AS etapa
FROM ({UNIFIED_BASE}) b"""

STAGE_DAYS = f"""
SELECT ordem, pedido_compra, CAST(emissao - dt_pedido AS INTEGER) AS d2,
  CAST(data_coleta - emissao AS INTEGER) AS d3, CAST(emissao_cte - data_coleta AS INTEGER) AS d4,
  CAST(data_embarque - emissao_cte AS INTEGER) AS d5, CAST(data_entrega - data_embarque AS INTEGER) AS d6,
  CAST(dt_faturamento - data_entrega AS INTEGER) AS d7, CAST(dt_entrega - dt_faturamento AS INTEGER) AS d8
FROM ({UNIFIED_BASE}) b"""

_STAGES = ["dt_pedido", "emissao", "data_coleta", "emissao_cte", "data_embarque", "data_entrega", "dt_faturamento", "dt_entrega"]
_SPANS = list(zip(_STAGES[:-1], _STAGES[1:], range(2, 9)))
#: Good Friday of the years in the test tables.
_GOOD_FRIDAYS = "'2024-03-29', '2025-04-18', '2026-04-03', '2027-03-26'"

ORDER_STAGE_REPORT = f"""
WITH o AS (
  SELECT pedido_compra, max(n_fornecedor) AS seller, {", ".join(f"max({c}) AS {c}" for c in _STAGES)}
  FROM ({UNIFIED_BASE}) b WHERE pedido_compra IS NOT NULL GROUP BY pedido_compra),
d AS (
  SELECT CAST(g AS DATE) AS day, sum(CASE WHEN isodow(g) < 6 AND strftime(g, '%m-%d') NOT IN ('01-01', '04-21', '05-01', '09-07', '10-12',
    '11-02', '11-15', '11-20', '12-25') AND strftime(g, '%Y-%m-%d') NOT IN ({_GOOD_FRIDAYS}) THEN 1 ELSE 0 END) OVER (ORDER BY g) AS upto
  FROM generate_series(TIMESTAMP '2024-01-01', TIMESTAMP '2027-12-31', INTERVAL 1 DAY) s(g))
SELECT o.*, {", ".join(f"CAST({b} - {a} AS INTEGER) AS c{k}" for a, b, k in _SPANS)},
  {", ".join(f"CASE WHEN {b} >= {a} THEN CAST(d{k}.upto - d{k - 1}.upto AS INTEGER) END AS u{k}" for a, b, k in _SPANS)}
FROM o {" ".join(f"LEFT JOIN d d{k} ON d{k}.day = o.{c}" for k, c in enumerate(_STAGES, 1))}"""

_STAGED = f"""
SELECT o.*, k.classe FROM (
  SELECT pedido_compra, max(uf) AS uf, {", ".join(f"max({c}) AS {c}" for c in _STAGES)}
  FROM ({UNIFIED_BASE}) b WHERE pedido_compra IS NOT NULL GROUP BY pedido_compra) o
JOIN (SELECT pedido_compra, classe FROM ({_CLASSIFIED}) c) k ON k.pedido_compra = o.pedido_compra"""

DAILY_BACKLOG = f"""
SELECT dia, etapa, count(*) AS pedidos, avg(idade) AS idade_media FROM (
  SELECT CAST(g AS DATE) AS dia, CAST(g AS DATE) - dt_pedido AS idade,
    CASE {" ".join(f"WHEN {c} <= CAST(g AS DATE) THEN {k}" for k, c in list(enumerate(_STAGES[:-1], 1))[::-1])} END AS etapa
  FROM ({_STAGED}) o JOIN generate_series(TIMESTAMP '2026-01-01', TIMESTAMP '2026-10-20', INTERVAL 1 DAY) s(g)
    ON dt_pedido <= CAST(g AS DATE) AND (dt_entrega IS NULL OR dt_entrega > CAST(g AS DATE))
  WHERE classe NOT IN ('cancelado', 'cancelado_presumido')) d
GROUP BY dia, etapa"""

DELIVERY_FORECAST = f"""
WITH o AS ({_STAGED}),
s AS ({" UNION ALL ".join(f"SELECT pedido_compra, uf, classe, dt_entrega, {k} AS etapa, {c} AS dia FROM o WHERE {c} IS NOT NULL"
                          for k, c in enumerate(_STAGES[:-1], 1))}),
h AS (SELECT uf, etapa, dt_entrega - dia AS dias, cume_dist() OVER (PARTITION BY uf, etapa ORDER BY dt_entrega - dia) AS part
      FROM s WHERE dt_entrega >= dia),
t AS (SELECT uf, etapa, count(*) AS casos, min(dias) FILTER (WHERE part >= 0.5) AS half, min(dias) FILTER (WHERE part >= 0.9) AS most
      FROM h GROUP BY uf, etapa),
w AS (SELECT pedido_compra, uf, max(etapa) AS etapa, arg_max(dia, etapa) AS dia FROM s
      WHERE dt_entrega IS NULL AND classe NOT IN ('cancelado', 'cancelado_presumido') GROUP BY pedido_compra, uf)
SELECT pedido_compra, w.uf, w.etapa, coalesce(casos, 0) AS casos, CAST(dia + CAST(half AS INTEGER) AS DATE) AS previsto,
  CAST(dia + CAST(most AS INTEGER) AS DATE) AS limite
FROM w LEFT JOIN t ON t.uf IS NOT DISTINCT FROM w.uf AND t.etapa = w.etapa"""
