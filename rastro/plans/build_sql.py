"""Check SQL (DuckDB dialect) for the build requests, used by the tests.

Each constant computes the same result as the request of the same name in
``build.py``, written independently as plain SQL over the input tables
registered as views under their table names. The SQL favours obviousness
over speed: correlated subqueries for the seller key, window functions for
"latest line wins".
"""

from __future__ import annotations


def inv_key(x: str) -> str:
    """Canonical invoice key of an expression."""
    s = f"regexp_replace(regexp_replace(CAST({x} AS VARCHAR), '[^0-9]', '', 'g'), '^0+', '')"
    return f"(CASE WHEN {s} <> '' THEN (CASE WHEN length({s}) >= 10 THEN {s} ELSE lpad({s}, 10, '0') END) END)"


def has_inv(x: str) -> str:
    s = f"regexp_replace(regexp_replace(CAST({x} AS VARCHAR), '[^0-9]', '', 'g'), '^0+', '')"
    return f"coalesce({s} <> '', false)"


def seller_key(x: str) -> str:
    return (f"(SELECT a.seller_key FROM seller_aliases a WHERE strpos(upper(CAST({x} AS VARCHAR)), "
            f"upper(a.alias)) > 0 ORDER BY a.priority, a.alias_id LIMIT 1)")


def plaus(x: str) -> str:
    return f"(CASE WHEN {x} BETWEEN DATE '2000-01-01' AND DATE '2099-12-31' THEN CAST({x} AS DATE) END)"


def jset(x: str, sep: str) -> str:
    return f"nullif(array_to_string(list_sort(list_distinct(list({x}))), '{sep}'), '')"


def utc_day(x: str) -> str:
    return f"CAST(timezone('UTC', {x}) AS DATE)"


def p_text(x: str) -> str:
    return f"nullif(regexp_replace(trim({x}), '^(-?[0-9]+)\\.0+$', '\\1'), '')"


def p_num(x: str) -> str:
    return (f"TRY_CAST(replace(nullif(regexp_extract({x}, '(-?[0-9]+(?:[.,][0-9]+)?)', 1), ''), ',', '.') "
            f"AS DOUBLE)")


def p_date(x: str) -> str:
    t = f"trim({x})"
    iso = "'^([0-9]{4})-([0-9]{2})-([0-9]{2})'"
    dmy = "'^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})'"
    ser = f"TRY_CAST(regexp_extract({t}, '^([0-9]+)(\\.0+)?$', 1) AS INTEGER)"
    return (f"(CASE WHEN regexp_matches({t}, {iso}) THEN TRY_CAST(regexp_extract({t}, {iso}, 1) || '-' || "
            f"regexp_extract({t}, {iso}, 2) || '-' || regexp_extract({t}, {iso}, 3) AS DATE) "
            f"WHEN regexp_matches({t}, {dmy}) THEN TRY_CAST(regexp_extract({t}, {dmy}, 3) || '-' || "
            f"lpad(regexp_extract({t}, {dmy}, 2), 2, '0') || '-' || lpad(regexp_extract({t}, {dmy}, 1), 2, '0') "
            f"AS DATE) "
            f"WHEN {ser} BETWEEN 20000 AND 80000 THEN DATE '1899-12-30' + {ser} END)")


SEP = "chr(31)"

SHEET_TYPED = f"""
SELECT CAST(linha AS BIGINT) AS linha, {p_text('no_coleta')} AS ncoleta, {p_text('fornecedor')} AS fornecedor,
  {p_text('origem')} AS origem, {p_text('destino')} AS destino, {p_date('data_da_coleta')} AS data_coleta,
  {p_text('transportadora')} AS transportadora, {p_text('notas_fiscais')} AS notas, {p_text('n_cte')} AS cte,
  {p_num('volumes')} AS volumes, {p_num('peso')} AS peso, {p_date('data_cte')} AS data_cte,
  {p_num('valor_da_nota')} AS valor_nota, {p_num('valor_total_de_frete')} AS valor_frete,
  {p_date('previsao_de_entrega')} AS previsao_entrega, {p_date('chegada_mao')} AS chegada_mao,
  {p_date('agenda_cd')} AS agenda_cd, CAST(NULL AS DOUBLE) AS meta, {p_num('lead_time')} AS lead_time,
  {p_num('dias_de_atraso')} AS dias_atraso, {p_text('status')} AS status
FROM sheet_rows"""

SHEET_COLLECTIONS = f"""
SELECT linha, ncoleta, fornecedor, origem, destino, data_coleta, transportadora,
  nullif(array_to_string(regexp_extract_all(notas, '[0-9]+'), ' / '), '') AS notas, cte, volumes, peso,
  data_cte, valor_nota, valor_frete, previsao_entrega, chegada_mao, agenda_cd, meta, lead_time, dias_atraso,
  upper(status) AS status
FROM ({SHEET_TYPED}) t WHERE ncoleta IS NOT NULL"""

SHEET_INVOICE_ROWS = f"""
SELECT nota_fiscal_explode, seller, linha, ncoleta, transportadora, cte, data_coleta, data_cte, agenda_cd, status
FROM (
  SELECT *, row_number() OVER (PARTITION BY nota_fiscal_explode, seller ORDER BY linha DESC) AS rn
  FROM (
    SELECT t.*, {seller_key('t.fornecedor')} AS seller, {inv_key('u.run')} AS nota_fiscal_explode
    FROM ({SHEET_TYPED}) t, unnest(regexp_extract_all(t.notas, '[0-9]+')) AS u(run)
  ) x WHERE seller IS NOT NULL AND nota_fiscal_explode IS NOT NULL
) y WHERE rn = 1"""

TRACKING_ROLLUP = f"""
SELECT nf, seller, count(*) AS tk_itens,
  max({plaus('data_coleta')}) AS tk_coleta, max({plaus('emissao_cte')}) AS tk_emissao_cte,
  max({plaus('data_embarque')}) AS tk_embarque, max({plaus('data_entrega')}) AS tk_entrega,
  {jset('transportador', ', ')} AS tk_transportadora, {jset('cte', ', ')} AS tk_cte,
  {jset(f"CASE WHEN transportador IS NOT NULL THEN transportador || {SEP} || coalesce(cte, '') END", ',')}
    AS tk_transportes
FROM (SELECT *, {inv_key('nota_fiscal_explode')} AS nf, {seller_key('nome_forn')} AS seller FROM air_tracking) t
WHERE seller IS NOT NULL
GROUP BY nf, seller"""

ELIGIBLE_DOCS = f"""
SELECT * FROM (
  SELECT *, {seller_key('nome_transportador_forn')} AS seller_key,
    regexp_replace(CAST(cte AS VARCHAR), '^0+', '') AS cte_key,
    regexp_replace(regexp_replace(CAST(nfe AS VARCHAR), '[^0-9]', '', 'g'), '^0+', '') AS nf_num
  FROM carrier_docs
) d
WHERE seller_key IS NOT NULL AND substr(regexp_replace(cnpj, '[^0-9]', '', 'g'), 1, 8) = '07431920'
  AND emissao >= TIMESTAMPTZ '2026-01-01 00:00:00+00' AND cte_key <> '' AND nf_num <> ''
  AND coalesce(situacao, 0) <> 2"""

CARRIER_DOC_INGEST = f"""
SELECT cte_key AS cte,
  (SELECT a.display_name FROM seller_aliases a WHERE a.seller_key = g.seller_key
   ORDER BY a.priority, a.alias_id LIMIT 1) AS seller,
  chave_cte, {utc_day('emissao_hora')} AS emissao, emissao_hora, emissor, cnpj_emissor, uf_origem,
  municipio_origem, array_to_string(notas_l, ' / ') AS notas, CAST(len(notas_l) AS INTEGER) AS qtd_notas,
  valor_frete, valor_carga
FROM (
  SELECT cte_key, seller_key, max(chave_cte) AS chave_cte, min(emissao) AS emissao_hora, max(nome) AS emissor,
    max(cnpj) AS cnpj_emissor, max(uf_origem) AS uf_origem, max(municipio_origem) AS municipio_origem,
    list_sort(list_distinct(list(nf_num))) AS notas_l, max(valor) AS valor_frete,
    max(valor_total_carga) AS valor_carga
  FROM ({ELIGIBLE_DOCS}) e GROUP BY cte_key, seller_key
) g"""

DOC_BY_INVOICE = f"""
SELECT nf, seller_key AS seller, {utc_day('min(emissao)')} AS bt_emissao,
  {jset('cte_key', ', ')} AS bt_cte, {jset(f"'AEROVALE' || {SEP} || cte_key", ',')} AS bt_transportes
FROM (SELECT *, {inv_key('nfe')} AS nf FROM ({ELIGIBLE_DOCS}) e0) e
GROUP BY nf, seller_key"""

INVOICE_DATE_SET = f"""
SELECT nf, seller, list_sort(list_distinct(list({plaus(utc_day('emissao'))}))) AS dates
FROM (SELECT *, {inv_key('nfe')} AS nf, {seller_key('nome_forn_emitente')} AS seller FROM seller_invoices) i
WHERE seller IS NOT NULL AND nf IS NOT NULL AND emissao >= TIMESTAMPTZ '2026-01-01 00:00:00+00'
GROUP BY nf, seller"""

SCAN_DISTINCT = "SELECT DISTINCT * FROM manifest_lines"

ROLLING_RETENTION = f"""
SELECT * FROM ({SCAN_DISTINCT}) m
WHERE {has_inv('nota_fiscal_explode')} OR {has_inv('numero_documento_nove_posicoes')}
  OR dt_pedido IS NULL OR dt_pedido > DATE '2026-08-31'"""

_MANIFEST_HEAD = ("pedido_compra, centro, pedido, ordem, nf, fornecedor, n_fornecedor, dt_pedido, dt_liberacao, "
                  "dt_faturamento, dt_entrega, no_prazo, centro_expedicao, cidade, bairro, zona, uf, "
                  "documento_compras, numero_documento_nove_posicoes, origem, nome_forn")

UNIFIED_BASE = f"""
WITH r AS ({ROLLING_RETENTION}),
m AS (
  SELECT r.*, coalesce(CAST(r.nota_fiscal_explode AS VARCHAR), {inv_key('r.numero_documento_nove_posicoes')})
    AS nfe2 FROM r
),
mk AS (SELECT m.*, {inv_key('m.nfe2')} AS _nf, {seller_key('m.n_fornecedor')} AS _seller FROM m),
tk AS ({TRACKING_ROLLUP}),
bt AS ({DOC_BY_INVOICE}),
bn AS ({INVOICE_DATE_SET}),
pl AS ({SHEET_INVOICE_ROWS}),
j AS (
  SELECT mk.*, tk.tk_itens, tk.tk_coleta, tk.tk_emissao_cte, tk.tk_embarque, tk.tk_entrega, tk.tk_transportadora,
    tk.tk_cte, tk.tk_transportes, bt.bt_emissao, bt.bt_cte, bt.bt_transportes, bn.dates AS bn_datas,
    pl.ncoleta AS pl_ncoleta, pl.transportadora AS pl_transportadora, pl.cte AS pl_cte,
    pl.data_coleta AS pl_data_coleta, pl.data_cte AS pl_data_cte, pl.agenda_cd AS pl_agenda_cd,
    pl.status AS pl_status
  FROM mk
  LEFT JOIN tk ON tk.nf = mk._nf AND tk.seller = mk._seller
  LEFT JOIN bt ON bt.nf = mk._nf AND bt.seller = mk._seller
  LEFT JOIN bn ON bn.nf = mk._nf AND bn.seller = mk._seller
  LEFT JOIN pl ON pl.nota_fiscal_explode = mk._nf AND pl.seller = mk._seller
)
SELECT {_MANIFEST_HEAD}, nfe2 AS nota_fiscal_explode,
  coalesce(list_min(list_filter(bn_datas, lambda d: d >= dt_pedido)),
           CASE WHEN tk_itens IS NOT NULL THEN {plaus('emissao')} END) AS emissao,
  coalesce(CASE WHEN tk_itens IS NOT NULL THEN {plaus('data_coleta')} END, tk_coleta, bt_emissao, pl_data_coleta)
    AS data_coleta,
  coalesce(CASE WHEN tk_itens IS NOT NULL THEN {plaus('emissao_cte')} END, tk_emissao_cte, bt_emissao, pl_data_cte)
    AS emissao_cte,
  coalesce(CASE WHEN tk_itens IS NOT NULL THEN {plaus('data_embarque')} END, tk_embarque, bt_emissao,
           CASE WHEN upper(pl_transportadora) LIKE '%AEROVALE%' THEN pl_data_cte END) AS data_embarque,
  coalesce(CASE WHEN tk_itens IS NOT NULL THEN {plaus('data_entrega')} END, tk_entrega, pl_agenda_cd)
    AS data_entrega,
  CASE WHEN tk_itens IS NOT NULL AND {plaus('data_entrega')} IS NOT NULL THEN 'manifest'
       WHEN tk_entrega IS NOT NULL THEN 'tracking' WHEN pl_agenda_cd IS NOT NULL THEN 'planilha' END
    AS fonte_entrega_cd,
  coalesce(tk_transportadora, CASE WHEN bt_cte IS NOT NULL THEN 'AEROVALE' END, pl_transportadora)
    AS transportadora,
  coalesce(tk_cte, bt_cte, pl_cte) AS cte,
  nullif(concat_ws(',', tk_transportes, bt_transportes,
         CASE WHEN pl_transportadora IS NOT NULL THEN pl_transportadora || {SEP} || coalesce(pl_cte, '') END), '')
    AS transportes,
  pl_ncoleta, pl_agenda_cd, pl_status
FROM j"""

FILL_RATE_AUDIT = f"""
WITH r AS ({ROLLING_RETENTION}), b AS ({UNIFIED_BASE})
SELECT 'data_coleta' AS measure, (SELECT count(data_coleta) FROM r) AS before,
  (SELECT count(data_coleta) FROM b) AS after
UNION ALL SELECT 'emissao', (SELECT count(emissao) FROM r), (SELECT count(emissao) FROM b)
UNION ALL SELECT 'emissao_cte', (SELECT count(emissao_cte) FROM r), (SELECT count(emissao_cte) FROM b)
UNION ALL SELECT 'data_embarque', (SELECT count(data_embarque) FROM r), (SELECT count(data_embarque) FROM b)
UNION ALL SELECT 'data_entrega', (SELECT count(data_entrega) FROM r), (SELECT count(data_entrega) FROM b)
UNION ALL SELECT 'fonte:' || coalesce(fonte_entrega_cd, 'null'), CAST(NULL AS BIGINT), count(*)
  FROM b GROUP BY fonte_entrega_cd"""

KEY_COLLISION_AUDIT = f"""
SELECT nf, count(*) AS n_sellers, array_to_string(list_sort(list(seller)), ',') AS sellers
FROM (
  SELECT DISTINCT {inv_key('nota_fiscal_explode')} AS nf, {seller_key('n_fornecedor')} AS seller
  FROM manifest_lines
) p WHERE nf IS NOT NULL AND seller IS NOT NULL
GROUP BY nf HAVING count(*) >= 2"""

KEY_AGREEMENT_AUDIT = f"""
SELECT count(*) AS n_both, count(*) FILTER (WHERE a = b) AS n_equal, count(*) FILTER (WHERE a <> b) AS n_differ
FROM (
  SELECT {inv_key('nota_fiscal_explode')} AS a, {inv_key('numero_documento_nove_posicoes')} AS b
  FROM ({SCAN_DISTINCT}) m
) k WHERE a IS NOT NULL AND b IS NOT NULL"""

DUPLICATE_PROFILE = """
SELECT 'manifest_lines' AS table_name, (SELECT count(*) FROM manifest_lines) AS total,
  (SELECT count(*) FROM (SELECT DISTINCT * FROM manifest_lines)) AS "distinct",
  1 - (SELECT count(*) FROM (SELECT DISTINCT * FROM manifest_lines)) / (SELECT count(*) FROM manifest_lines)
    AS duplicate_ratio
UNION ALL
SELECT 'air_tracking', (SELECT count(*) FROM air_tracking), (SELECT count(*) FROM (SELECT DISTINCT * FROM air_tracking)),
  1 - (SELECT count(*) FROM (SELECT DISTINCT * FROM air_tracking)) / (SELECT count(*) FROM air_tracking)
UNION ALL
SELECT 'portal_commands', (SELECT count(*) FROM portal_commands),
  (SELECT count(*) FROM (SELECT DISTINCT * FROM portal_commands)),
  1 - (SELECT count(*) FROM (SELECT DISTINCT * FROM portal_commands)) / (SELECT count(*) FROM portal_commands)"""

DATE_TRUST_AUDIT = f"""
WITH m AS (
  SELECT *, {inv_key('coalesce(nota_fiscal_explode, numero_documento_nove_posicoes)')} AS chave, {seller_key('n_fornecedor')} AS sk
  FROM ({SCAN_DISTINCT}) d
  WHERE coalesce(data_coleta, emissao, emissao_cte, data_embarque, data_entrega) IS NOT NULL),
t AS (SELECT nf, seller FROM ({TRACKING_ROLLUP}) t0 WHERE nf IS NOT NULL),
r AS (
  SELECT ordem, pedido_compra, chave AS nf, CASE
    WHEN chave IS NULL OR NOT EXISTS (SELECT 1 FROM t WHERE t.nf = m.chave) THEN 'sem_tracking'
    WHEN NOT EXISTS (SELECT 1 FROM t WHERE t.nf = m.chave AND t.seller = m.sk) THEN 'outro_seller'
    WHEN emissao < dt_pedido AND EXISTS (
      SELECT 1 FROM (SELECT nf, seller, unnest(dates) AS day FROM ({INVOICE_DATE_SET}) i0) i
      WHERE i.nf = m.chave AND i.seller = m.sk AND i.day >= m.dt_pedido) THEN 'nf_reutilizada' END AS motivo
  FROM m)
SELECT * FROM r WHERE motivo IS NOT NULL"""


def _trail(feed: str, table: str, invoice: str, name: str) -> str:
    return f"SELECT '{feed}' AS feed, {inv_key(invoice)} AS nf, {seller_key(name)} AS seller FROM (SELECT DISTINCT * FROM {table}) f"


INVOICE_TRAIL = f"""
SELECT nf, seller, {", ".join(f"count(*) FILTER (WHERE feed = '{feed}') AS {feed}"
                              for feed in ("manifesto", "notas", "tracking", "ctes", "planilha"))}
FROM (
  {_trail("manifesto", "manifest_lines", "coalesce(nota_fiscal_explode, numero_documento_nove_posicoes)", "n_fornecedor")}
  UNION ALL {_trail("notas", "seller_invoices", "nfe", "nome_forn_emitente")}
  UNION ALL {_trail("tracking", "air_tracking", "nota_fiscal_explode", "nome_forn")}
  UNION ALL {_trail("ctes", "carrier_docs", "nfe", "nome_transportador_forn")}
  UNION ALL SELECT feed, nf, seller FROM (
    SELECT DISTINCT 'planilha', {inv_key("u.run")} AS nf, {seller_key("fornecedor")} AS seller, linha
    FROM sheet_rows, unnest(regexp_extract_all(notas_fiscais, '[0-9]+')) AS u(run)) p (feed, nf, seller, linha)
) t WHERE nf IS NOT NULL AND seller IS NOT NULL GROUP BY nf, seller"""
