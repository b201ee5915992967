"""Check SQL (DuckDB dialect) for the search and export requests, used by the tests.

Defaults: term '4417' (contains / cascade), '4500001234' (exact), document
'3200010', invoice '1580558', typed purchase order '45-0001', year 2026.
"""

from __future__ import annotations

from rastro.plans.build_sql import SEP, UNIFIED_BASE, seller_key


def _doc_member(col: str, number: str) -> str:
    return (f"coalesce(list_contains(list_transform(string_split({col}, ', '), "
            f"lambda m: regexp_replace(trim(m), '^0+', '')), '{number}'), false)")


_EXACT = ("(coalesce(pedido_compra = 4500001234, false) OR coalesce(nota_fiscal_explode = '4500001234', false) "
          f"OR {_doc_member('cte', '4500001234')})")

SEARCH_EXACT_MULTI = f"""
SELECT ordem, pedido_compra, nota_fiscal_explode, cte FROM ({UNIFIED_BASE}) b WHERE {_EXACT}"""

_CONTAINS = ("(coalesce(CAST(pedido_compra AS VARCHAR) LIKE '%4417%', false) "
             "OR coalesce(CAST(pedido AS VARCHAR) LIKE '%4417%', false) "
             "OR coalesce(CAST(ordem AS VARCHAR) LIKE '%4417%', false) "
             "OR coalesce(nota_fiscal_explode LIKE '%4417%', false) "
             "OR coalesce(transportes LIKE '%4417%', false))")

SEARCH_CONTAINS = f"SELECT ordem, pedido_compra FROM ({UNIFIED_BASE}) b WHERE {_CONTAINS}"

_S1 = ("(coalesce(pedido_compra = 4417, false) OR coalesce(nota_fiscal_explode = '0000004417', false) "
       f"OR {_doc_member('cte', '4417')})")
_S2 = ("(coalesce(pedido = 4417, false) OR coalesce(ordem = 4417, false) OR "
       "coalesce(numero_documento_nove_posicoes <> '' AND "
       "TRY_CAST(regexp_extract(numero_documento_nove_posicoes, '^\\s*([+-]?[0-9]+)', 1) AS BIGINT) = 4417, false))")
_S3 = f"({_CONTAINS} AND dt_pedido BETWEEN DATE '2026-01-01' AND DATE '2026-12-31')"

SEARCH_CASCADE = f"""
WITH b AS ({UNIFIED_BASE}),
s AS (
  SELECT ordem, pedido_compra, CASE WHEN {_S1} THEN 1 WHEN {_S2} THEN 2 WHEN {_S3} THEN 3 END AS stage FROM b
)
SELECT ordem, pedido_compra, CAST(stage AS INTEGER) AS stage FROM s
WHERE stage = (SELECT min(stage) FROM s)"""

DELIMITED_EXACT_MATCH = f"""
SELECT ordem, cte FROM ({UNIFIED_BASE}) b WHERE {_doc_member('cte', '3200010')}"""

FILTER_MISSING_CARRIER = f"SELECT ordem, pedido_compra FROM ({UNIFIED_BASE}) b WHERE transportadora IS NULL"

TRACKING_BY_INVOICE = """
SELECT CAST(row_number() OVER (ORDER BY descricao_material NULLS FIRST, nfe_id, transportador NULLS FIRST,
  cte NULLS FIRST) AS INTEGER) AS pos, nfe_id, descricao_material, transportador, cte
FROM air_tracking
WHERE lpad(regexp_replace(nota_fiscal_explode, '^0+', ''), 10, '0') = '0001580558'"""

PO_NUMBER_CONTAINS = f"""
SELECT DISTINCT pedido_compra FROM ({UNIFIED_BASE}) b
WHERE pedido_compra IS NOT NULL AND CAST(pedido_compra AS VARCHAR) LIKE '%450001%'"""

EXPORT_FORMAT = f"""
SELECT coalesce(nullif(CAST(pedido_compra AS VARCHAR), ''), '—') AS pedido_compra,
  coalesce(nullif(CAST(ordem AS VARCHAR), ''), '—') AS ordem,
  coalesce(strftime(dt_pedido, '%d/%m/%Y'), '—') AS dt_pedido,
  coalesce(strftime(data_entrega, '%d/%m/%Y'), '—') AS data_entrega,
  coalesce(nullif(n_fornecedor, ''), '—') AS n_fornecedor,
  coalesce(nullif(transportadora, ''), '—') AS transportadora
FROM ({UNIFIED_BASE}) b"""

_PAIRS = f"""
WITH b AS (
  SELECT row_number() OVER () AS lid, ordem, {seller_key('n_fornecedor')} AS sk, transportes
  FROM ({UNIFIED_BASE}) u WHERE dt_pedido BETWEEN DATE '2026-01-01' AND DATE '2026-12-31'
),
p0 AS (
  SELECT lid, ordem, sk, unnest(string_split(transportes, ',')) AS pair,
    generate_subscripts(string_split(transportes, ','), 1) AS i
  FROM b WHERE transportes IS NOT NULL
),
p AS (
  SELECT lid, ordem, sk, i, string_split(pair, {SEP})[1] AS carrier,
    coalesce(string_split(pair, {SEP})[2], '') AS cte
  FROM p0 WHERE pair <> ''
),
a AS (
  SELECT p.* FROM p WHERE EXISTS (
    SELECT 1 FROM carrier_rules r
    WHERE strpos(upper(p.carrier), upper(r.carrier_contains)) > 0
      AND (r.seller_keys IS NULL OR coalesce(list_contains(r.seller_keys, p.sk), false)))
),
c AS (SELECT lid, any_value(ordem) AS ordem, carrier, min(i) AS i FROM a GROUP BY lid, carrier),
d AS (SELECT lid, cte, min(i) AS i FROM a WHERE cte <> '' GROUP BY lid, cte),
ca AS (SELECT lid, any_value(ordem) AS ordem, array_to_string(list(carrier ORDER BY i), ', ') AS t
       FROM c GROUP BY lid),
da AS (SELECT lid, array_to_string(list(cte ORDER BY i), ', ') AS x FROM d GROUP BY lid)"""

CARRIER_REPORT_EXPORT = f"""{_PAIRS}
SELECT ca.ordem, ca.t AS transportadoras, coalesce(da.x, '') AS ctes FROM ca LEFT JOIN da USING (lid)"""

RULE_PICK_PAIRS = f"""{_PAIRS}
SELECT ca.ordem, ca.t AS transportadoras, coalesce(da.x, '') AS ctes FROM ca LEFT JOIN da USING (lid)
WHERE lid IN (SELECT lid FROM a WHERE regexp_replace(cte, '^0+', '') = '3200010')"""

ORDER_LIST = f"""
WITH b AS (
  SELECT * FROM ({UNIFIED_BASE}) u
  WHERE pedido_compra IS NOT NULL AND dt_pedido BETWEEN DATE '2026-01-01' AND DATE '2026-10-20' AND uf = 'AM'
    AND transportadora = 'AEROVALE CARGAS' AND n_fornecedor = (SELECT display_name FROM seller_aliases ORDER BY priority, alias_id LIMIT 1)),
p AS (SELECT *, lag(pedido_compra) OVER (ORDER BY dt_pedido DESC, pedido_compra DESC, ordem DESC, pedido DESC) AS before FROM b)
SELECT row_number() OVER (ORDER BY dt_pedido DESC, pedido_compra DESC, ordem DESC, pedido DESC) AS pos,
  dt_pedido, pedido_compra, ordem, pedido, n_fornecedor, nota_fiscal_explode, dt_entrega
FROM p WHERE before IS DISTINCT FROM pedido_compra"""

NUMBER_INDEX = f"""
SELECT numero, mes, count(*) AS linhas FROM (
  SELECT strftime(dt_pedido, '%Y-%m') AS mes, unnest(list_distinct(regexp_extract_all(concat_ws('|', pedido_compra, pedido,
    ordem, nota_fiscal_explode, transportes), '[0-9]+'))) AS numero
  FROM ({UNIFIED_BASE}) b) n
GROUP BY numero, mes"""
