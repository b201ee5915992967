"""Check SQL (DuckDB dialect) for the collections workflow requests, used by the tests.

Defaults: as of 2026-10-20, period 2026-09-01..2026-09-30 and text '22' for
the collections search.
"""

from __future__ import annotations

from rastro.plans.build_sql import CARRIER_DOC_INGEST, SHEET_COLLECTIONS, SHEET_INVOICE_ROWS, inv_key, seller_key

_WAY = "('TRANSITO', 'PROGRAMADO', 'EM ROTA CD', 'AGENDADO', 'SEFAZ')"
_PORTAL_DOCS = ("SELECT regexp_replace(cte, '^0+', '') FROM portal_collections "
                "WHERE regexp_replace(cte, '^0+', '') <> ''")
_PORTAL_NUMBERS = "SELECT ncoleta FROM portal_collections WHERE ncoleta IS NOT NULL"

PENDING_COUNT = """
SELECT count(*) AS n FROM portal_collections WHERE liberado_cd = 1 AND coalesce(status_cd, 'pendente') = 'pendente'"""

PRIORITY_SORT = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY prioridade, since DESC NULLS LAST, id DESC) AS INTEGER) AS pos,
    id, prioridade, status_cd, liberado_em, criado_em
  FROM (
    SELECT *, CAST(CASE WHEN coalesce(status_cd, 'pendente') = 'recebido' THEN 3
                        WHEN coalesce(status_cd, 'pendente') = 'coletado' THEN 2
                        WHEN visto_cd_em IS NULL THEN 0 ELSE 1 END AS INTEGER) AS prioridade,
      coalesce(TRY_CAST(liberado_em AS TIMESTAMPTZ), TRY_CAST(criado_em AS TIMESTAMPTZ)) AS since
    FROM portal_collections WHERE liberado_cd = 1
  ) p
) q WHERE pos <= 1000"""

LATEST_N = """
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY TRY_CAST(criado_em AS TIMESTAMPTZ) DESC NULLS LAST, id DESC) AS INTEGER)
    AS pos, id, criado_em
  FROM portal_collections
) q WHERE pos <= 3"""

COLLECTIONS_SEARCH = """
SELECT id FROM portal_collections
WHERE coalesce(TRY_CAST(substr(data_coleta, 1, 10) AS DATE),
               CAST(timezone('UTC', TRY_CAST(criado_em AS TIMESTAMPTZ)) AS DATE))
      BETWEEN DATE '2026-09-01' AND DATE '2026-09-30'
  AND (coalesce(upper(nota_fiscal) LIKE '%22%', false) OR coalesce(upper(cte) LIKE '%22%', false)
       OR coalesce(upper(seller) LIKE '%22%', false))"""

INSERT_ONCE = f"""
WITH s AS ({SHEET_COLLECTIONS}), f AS (SELECT ncoleta, min(linha) AS m FROM s GROUP BY ncoleta)
SELECT s.linha, s.ncoleta,
  (s.ncoleta IS NULL OR (s.linha = f.m AND s.ncoleta NOT IN ({_PORTAL_NUMBERS}))) AS aceito
FROM s LEFT JOIN f ON f.ncoleta = s.ncoleta"""

NOT_IN_PORTAL = f"""
WITH s AS ({SHEET_COLLECTIONS}),
c AS (
  SELECT * FROM s
  WHERE upper(transportadora) LIKE '%AEROVALE%' AND status IN {_WAY} AND ncoleta IS NOT NULL
    AND ncoleta NOT IN ({_PORTAL_NUMBERS})
    AND coalesce(regexp_replace(cte, '^0+', ''), '') NOT IN ({_PORTAL_DOCS})
)
SELECT ncoleta, linha, fornecedor, cte, data_coleta
FROM (SELECT *, row_number() OVER (PARTITION BY ncoleta ORDER BY linha) AS rn FROM c) x WHERE rn = 1"""

RELEASE_FROM_SHEET = f"""
WITH s AS ({SHEET_COLLECTIONS}),
r AS (SELECT DISTINCT ncoleta FROM s WHERE (status IS NULL OR status <> 'ENTREGUE') AND ncoleta IS NOT NULL),
e AS ({NOT_IN_PORTAL})
SELECT r.ncoleta, e.ncoleta IS NOT NULL AS aceito,
  CASE WHEN e.ncoleta IS NOT NULL THEN 'planilha' END AS origem,
  CASE WHEN e.ncoleta IS NOT NULL THEN true END AS liberado,
  CASE WHEN e.ncoleta IS NOT NULL THEN 'pendente' END AS status_cd
FROM r LEFT JOIN e ON e.ncoleta = r.ncoleta"""

IN_TRANSIT = f"""
SELECT CAST(row_number() OVER (
    ORDER BY coalesce(TRY_CAST(regexp_extract(ncoleta, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT), 0), linha) AS INTEGER)
    AS pos, linha, ncoleta, status,
  (SELECT max(TRY_CAST(executado_em AS TIMESTAMPTZ)) FROM sync_runs WHERE tabela = 'coletas_planilha')
    AS atualizado_em
FROM ({SHEET_COLLECTIONS}) s WHERE status IN {_WAY}"""

PRIORITY_LOOKUP = f"""
WITH s AS ({SHEET_COLLECTIONS}), si AS ({SHEET_INVOICE_ROWS}),
bn AS (
  SELECT ncoleta, linha, agenda_cd FROM (
    SELECT *, row_number() OVER (PARTITION BY ncoleta ORDER BY linha) AS rn FROM s) x WHERE rn = 1
),
bd AS (
  SELECT d, linha, agenda_cd FROM (
    SELECT *, regexp_replace(cte, '^0+', '') AS d,
      row_number() OVER (PARTITION BY regexp_replace(cte, '^0+', '') ORDER BY linha DESC) AS rn
    FROM s WHERE regexp_replace(cte, '^0+', '') <> '') x WHERE rn = 1
),
p AS (SELECT *, {seller_key('seller')} AS sk FROM portal_collections),
pi0 AS (
  SELECT id, sk, unnest(string_split(coalesce(nota_fiscal, ''), '/')) AS x,
    generate_subscripts(string_split(coalesce(nota_fiscal, ''), '/'), 1) AS i
  FROM p
),
pi AS (SELECT id, sk, i, {inv_key('x')} AS nf FROM pi0),
bi AS (
  SELECT id, linha, agenda_cd FROM (
    SELECT pi.id, si.linha, si.agenda_cd, row_number() OVER (PARTITION BY pi.id ORDER BY pi.i) AS rn
    FROM pi JOIN si ON si.nota_fiscal_explode = pi.nf AND si.seller = pi.sk) x WHERE rn = 1
)
SELECT p.id, coalesce(bn.linha, bd.linha, bi.linha) AS linha,
  CASE WHEN bn.ncoleta IS NOT NULL THEN 'ncoleta' WHEN bd.d IS NOT NULL THEN 'cte'
       WHEN bi.id IS NOT NULL THEN 'nf' END AS via,
  CASE WHEN bn.ncoleta IS NOT NULL THEN bn.agenda_cd WHEN bd.d IS NOT NULL THEN bd.agenda_cd
       ELSE bi.agenda_cd END AS agenda_cd
FROM p LEFT JOIN bn ON bn.ncoleta = p.ncoleta
  LEFT JOIN bd ON bd.d = regexp_replace(p.cte, '^0+', '')
  LEFT JOIN bi ON bi.id = p.id"""

RECEIPT_VS_PLAN = f"""
SELECT p.id, CAST(timezone('UTC', TRY_CAST(p.recebido_em AS TIMESTAMPTZ)) - INTERVAL 4 HOUR AS DATE) AS dia,
  l.agenda_cd AS agenda,
  CASE WHEN l.agenda_cd IS NULL THEN 'aguardando_planilha'
       WHEN l.agenda_cd = CAST(timezone('UTC', TRY_CAST(p.recebido_em AS TIMESTAMPTZ)) - INTERVAL 4 HOUR AS DATE)
         THEN 'confirmado' ELSE 'dia_diferente' END AS situacao
FROM portal_collections p LEFT JOIN ({PRIORITY_LOOKUP}) l ON l.id = p.id
WHERE p.recebido_em IS NOT NULL"""

WORKFLOW_LIST = f"""
SELECT w.pos, w.id, l.agenda_cd, d.notas
FROM ({PRIORITY_SORT}) w JOIN portal_collections p ON p.id = w.id
  LEFT JOIN ({PRIORITY_LOOKUP}) l ON l.id = w.id
  LEFT JOIN ({CARRIER_DOC_INGEST}) d ON d.cte = regexp_replace(p.cte, '^0+', '') AND d.seller = p.seller"""

SUPERSEDED_DOCS = f"""
WITH d AS ({CARRIER_DOC_INGEST})
SELECT cte, seller, notas, emissao_hora FROM d
WHERE emissao_hora = (SELECT max(d2.emissao_hora) FROM d d2 WHERE d2.notas IS NOT DISTINCT FROM d.notas)"""

NEW_DOC_CANDIDATES = f"""
WITH c AS ({SUPERSEDED_DOCS}), s AS ({SHEET_COLLECTIONS}),
bd AS (
  SELECT d, status, ncoleta FROM (
    SELECT *, regexp_replace(cte, '^0+', '') AS d,
      row_number() OVER (PARTITION BY regexp_replace(cte, '^0+', '') ORDER BY linha DESC) AS rn
    FROM s WHERE regexp_replace(cte, '^0+', '') <> '') x WHERE rn = 1
)
SELECT c.cte, c.seller, c.notas, bd.ncoleta
FROM c LEFT JOIN bd ON bd.d = c.cte
WHERE CAST(timezone('UTC', c.emissao_hora) AS DATE) >= DATE '2026-10-13'
  AND c.cte NOT IN ({_PORTAL_DOCS})
  AND coalesce(bd.status, '') <> 'ENTREGUE'
  AND (bd.ncoleta IS NULL OR bd.ncoleta NOT IN ({_PORTAL_NUMBERS}))"""
