"""The warehouse collections workflow: work lists, sheet lookups, air
documents that become collections, and request pre-fill.

Lookups "first / last sheet line per key" are ``min_by`` / ``max_by``
aggregates (combined map-side, never a sort of a whole group); the portal
table is then left-joined to each reduced lookup, and the priority between
lookups is a ``coalesce``. Lists that need positions number at most their
page size through a top-k, or use the distributed position helper.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rastro.functions import dates as D
from rastro.functions import keys as K
from rastro.functions.cells import int_prefix
from rastro.functions.sellers import SellerAliases
from rastro.operators.ordering import global_position, take_ordered

PENDING, COLLECTED, RECEIVED = "pendente", "coletado", "recebido"
# Sheet statuses of loads still on their way.
ON_THE_WAY = ["TRANSITO", "PROGRAMADO", "EM ROTA CD", "AGENDADO", "SEFAZ"]
DELIVERED = "ENTREGUE"
AIR_CARRIER = "AEROVALE"
WORK_LIST_LIMIT = 1000
LATEST_N = 3


def status_or_pending(c: str = "status_cd") -> Column:
    return F.coalesce(F.col(c), F.lit(PENDING))


def pending_count(portal: DataFrame) -> DataFrame:
    """Released collections still pending at the warehouse."""
    return portal.where((F.col("liberado_cd") == 1) & (status_or_pending() == PENDING)).agg(
        F.count(F.lit(1)).alias("n"))


def priority(portal: DataFrame) -> DataFrame:
    st = status_or_pending()
    prio = (F.when(st == RECEIVED, 3).when(st == COLLECTED, 2)
            .when(F.col("visto_cd_em").isNull(), 0).otherwise(1))
    since = F.coalesce(D.parse_instant("liberado_em"), D.parse_instant("criado_em"))
    return portal.withColumn("prioridade", prio.cast("int")).withColumn("_since", since)


def priority_sort(portal: DataFrame, limit: int = WORK_LIST_LIMIT) -> DataFrame:
    """Released collections: new pending, seen pending, collected, received;
    then most recently released (or created) first, then newest id."""
    p = priority(portal.where(F.col("liberado_cd") == 1))
    order = [F.col("prioridade").asc(), F.col("_since").desc_nulls_last(), F.col("id").desc()]
    return take_ordered(p, order, limit).select("pos", "id", "prioridade", "status_cd", "liberado_em",
                                                "criado_em")


def latest_n(portal: DataFrame, n: int = LATEST_N) -> DataFrame:
    order = [D.parse_instant("criado_em").desc_nulls_last(), F.col("id").desc()]
    return take_ordered(portal, order, n).select("pos", "id", "criado_em")


def collections_search(portal: DataFrame, date_from: dt.date, date_to: dt.date, text: str) -> DataFrame:
    """Collections of a period (collection day, else the UTC creation day)
    whose invoice, document or seller contains the text (any case)."""
    day = F.coalesce(F.try_to_date(F.substring("data_coleta", 1, 10), "yyyy-MM-dd"),
                     D.day_of_instant(D.parse_instant("criado_em")))
    t = text.upper()
    match = F.lit(False)
    for c in ("nota_fiscal", "cte", "seller"):
        match = match | F.coalesce(F.upper(F.col(c)).contains(t), F.lit(False))
    return portal.where(day.between(F.lit(date_from), F.lit(date_to)) & match).select("id")


# -- the sheet against the portal ----------------------------------------------------

def portal_numbers(portal: DataFrame) -> DataFrame:
    return portal.where(F.col("ncoleta").isNotNull()).select(F.col("ncoleta").alias("_n")).distinct()


def portal_docs(portal: DataFrame) -> DataFrame:
    d = K.doc_key(F.col("cte"))
    return portal.where(d != "").select(d.alias("_d")).distinct()


def insert_once(requests: DataFrame, portal: DataFrame) -> DataFrame:
    """Accept a request (in line order) unless its collection number is in
    the portal or was accepted earlier; a null number is never a duplicate.
    Only the first request of a number can be accepted, so this is one
    aggregate per number and one anti-membership test."""
    first = requests.where(F.col("ncoleta").isNotNull()).groupBy("ncoleta").agg(
        F.min("linha").alias("_first"))
    known = portal_numbers(portal).withColumn("_known", F.lit(True))
    r = (requests.join(first, "ncoleta", "left")
         .join(known, requests["ncoleta"] == known["_n"], "left"))
    aceito = F.col("ncoleta").isNull() | ((F.col("linha") == F.col("_first")) & F.col("_known").isNull())
    return r.select("linha", "ncoleta", aceito.alias("aceito"))


def not_in_portal(sheet: DataFrame, portal: DataFrame) -> DataFrame:
    """Air collections on their way per the sheet that the portal does not
    know, by number or by document; first line per collection number."""
    s = sheet.where(F.upper(F.col("transportadora")).contains(AIR_CARRIER)
                    & F.col("status").isin(*ON_THE_WAY) & F.col("ncoleta").isNotNull())
    s = s.join(portal_numbers(portal), s["ncoleta"] == F.col("_n"), "left_anti")
    s = s.withColumn("_d", F.coalesce(K.doc_key(F.col("cte")), F.lit("")))
    s = s.join(portal_docs(portal), "_d", "left_anti")
    g = s.groupBy("ncoleta").agg(F.min_by(F.struct("linha", "fornecedor", "cte", "data_coleta"),
                                          F.col("linha")).alias("_f"))
    return g.select("ncoleta", "_f.linha", "_f.fornecedor", "_f.cte", "_f.data_coleta")


def release_from_sheet(sheet: DataFrame, eligible: DataFrame) -> DataFrame:
    """Every requested collection number (sheet lines not delivered) with the
    decision; accepted ones carry the values the portal row is created with."""
    req = (sheet.where(~F.coalesce(F.col("status") == DELIVERED, F.lit(False)) & F.col("ncoleta").isNotNull())
           .select("ncoleta").distinct())
    ok = eligible.select("ncoleta", F.lit(True).alias("_ok"))
    r = req.join(ok, "ncoleta", "left")
    aceito = F.col("_ok").isNotNull()
    return r.select("ncoleta", aceito.alias("aceito"),
                    F.when(aceito, F.lit("planilha")).alias("origem"),
                    F.when(aceito, F.lit(True)).alias("liberado"),
                    F.when(aceito, F.lit(PENDING)).alias("status_cd"))


def in_transit(sheet: DataFrame, runs: DataFrame) -> DataFrame:
    """Loads on their way in sheet order, with the latest sheet sync instant."""
    s = sheet.where(F.col("status").isin(*ON_THE_WAY)).withColumn("_n", int_prefix("ncoleta"))
    s = global_position(s, [F.col("_n").asc(), F.col("linha").asc()])
    last = (runs.where(F.col("tabela") == "coletas_planilha")
            .agg(F.max(D.parse_instant("executado_em")).alias("atualizado_em"))
            .withColumn("_k", F.lit(1)))
    # one-row table: broadcast on a constant key
    return (s.withColumn("_k", F.lit(1)).join(F.broadcast(last), "_k")
            .select("pos", "linha", "ncoleta", "status", "atualizado_em"))


def sheet_lookups(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(first line per collection number, last line per zero-trimmed document)."""
    payload = F.struct("linha", "agenda_cd")
    by_number = sheet.groupBy("ncoleta").agg(F.min_by(payload, F.col("linha")).alias("_by_n"))
    d = K.doc_key(F.col("cte"))
    by_doc = (sheet.where(d != "").groupBy(d.alias("_doc"))
              .agg(F.max_by(F.struct("linha", "agenda_cd", "status", "ncoleta"), F.col("linha")).alias("_by_d")))
    return by_number, by_doc


def priority_lookup(portal: DataFrame, sheet: DataFrame, sheet_invoices: DataFrame,
                    sellers: SellerAliases) -> DataFrame:
    """Sheet line of each portal collection: by collection number (first
    line), else by zero-trimmed document (last line), else by the first of
    its invoices, in listed order, found for the same seller."""
    by_number, by_doc = sheet_lookups(sheet)
    p = sellers.attach(portal.select("id", "ncoleta", "cte", "nota_fiscal", "seller"), "seller", "_sk")
    inv = p.select("id", "_sk", F.posexplode(F.split(F.coalesce("nota_fiscal", F.lit("")), "/"))
                   .alias("_pos", "_raw")).withColumn("_nf", K.invoice_key("_raw"))
    inv = inv.where(F.col("_nf").isNotNull() & F.col("_sk").isNotNull())
    si = sheet_invoices.select(F.col("nota_fiscal_explode").alias("_nf"), F.col("seller").alias("_sk"),
                               F.struct("linha", "agenda_cd").alias("_l"))
    by_inv = (inv.join(si, ["_nf", "_sk"]).groupBy("id")
              .agg(F.min_by("_l", F.col("_pos")).alias("_by_i")))
    j = (p.join(by_number, "ncoleta", "left")
          .withColumn("_doc", K.doc_key(F.col("cte")))
          .join(by_doc, "_doc", "left")
          .join(by_inv, "id", "left"))
    via = (F.when(F.col("_by_n").isNotNull(), F.lit("ncoleta"))
           .when(F.col("_by_d").isNotNull(), F.lit("cte"))
           .when(F.col("_by_i").isNotNull(), F.lit("nf")))
    linha = F.coalesce(F.col("_by_n.linha"), F.col("_by_d.linha"), F.col("_by_i.linha"))
    agenda = (F.when(F.col("_by_n").isNotNull(), F.col("_by_n.agenda_cd"))
              .when(F.col("_by_d").isNotNull(), F.col("_by_d.agenda_cd"))
              .otherwise(F.col("_by_i.agenda_cd")))
    return j.select("id", linha.alias("linha"), via.alias("via"), agenda.alias("agenda_cd"))


def receipt_vs_plan(portal: DataFrame, lookup: DataFrame) -> DataFrame:
    """Warehouse receipt day (business zone) against the sheet appointment."""
    r = portal.where(F.col("recebido_em").isNotNull()).select(
        "id", D.business_day_of_instant(D.parse_instant("recebido_em")).alias("dia"))
    r = r.join(lookup.select("id", F.col("agenda_cd").alias("agenda")), "id", "left")
    situacao = (F.when(F.col("agenda").isNull(), F.lit("aguardando_planilha"))
                .when(F.col("agenda") == F.col("dia"), F.lit("confirmado"))
                .otherwise(F.lit("dia_diferente")))
    return r.select("id", "dia", "agenda", situacao.alias("situacao"))


def workflow_list(work: DataFrame, portal: DataFrame, lookup: DataFrame, docs: DataFrame) -> DataFrame:
    """Work list with the sheet appointment and the air document's invoices."""
    p = portal.select("id", K.doc_key(F.col("cte")).alias("_doc"), F.col("seller").alias("_seller"))
    d = docs.select(F.col("cte").alias("_doc"), F.col("seller").alias("_seller"), "notas")
    w = (work.join(p, "id", "left").join(d, ["_doc", "_seller"], "left")
         .join(lookup.select("id", "agenda_cd"), "id", "left"))
    return w.select("pos", "id", "agenda_cd", "notas")


# -- air documents ------------------------------------------------------------------

def superseded_docs(docs: DataFrame) -> DataFrame:
    """Documents not replaced by a later one with the same invoice list
    (ties on the latest time all kept)."""
    latest = docs.groupBy("notas").agg(F.max("emissao_hora").alias("_latest"))
    kept = docs.join(latest, (docs["notas"].eqNullSafe(latest["notas"]))
                     & (docs["emissao_hora"] == latest["_latest"]), "left_semi")
    return kept.select("cte", "seller", "notas", "emissao_hora")


def new_doc_candidates(current: DataFrame, portal: DataFrame, sheet: DataFrame, since: dt.date) -> DataFrame:
    """Recent current documents the portal does not have, whose sheet line
    (same document, last line) is not delivered and not a known collection."""
    c = current.where(D.day_of_instant("emissao_hora") >= F.lit(since))
    c = c.join(portal_docs(portal), c["cte"] == F.col("_d"), "left_anti")
    _, by_doc = sheet_lookups(sheet)
    c = c.join(by_doc, c["cte"] == by_doc["_doc"], "left")
    known = portal_numbers(portal).withColumn("_known", F.lit(True))
    c = c.join(known, F.col("_by_d.ncoleta") == known["_n"], "left")
    delivered = F.coalesce(F.col("_by_d.status") == DELIVERED, F.lit(False))
    return (c.where(~delivered & F.col("_known").isNull())
            .select("cte", "seller", "notas", F.col("_by_d.ncoleta").alias("ncoleta")))


# -- the collections table -------------------------------------------------------------

COLLECTION = "id bigint, seller string, cte string, ncoleta string, origem string, liberado boolean, status_cd string"


def shown_doc(c: str) -> Column:
    """A document number without outer spaces and leading zeros; null when nothing is left."""
    return F.nullif(K.strip_zeros(F.trim(c)), F.lit(""))


def portal_rows(portal: DataFrame, states: DataFrame) -> DataFrame:
    """The portal's own collections with the release and warehouse state that their commands lead to."""
    return portal.select("id", "seller", shown_doc("cte").alias("cte"), "ncoleta", "origem").join(
        states.select("id", "liberado", "status_cd"), "id", "left")


def blocked_rows(candidates: DataFrame) -> DataFrame:
    """Air documents (``new_doc_candidates``) as blocked collections."""
    return candidates.select(F.lit(None).cast("bigint").alias("id"), "seller", shown_doc("cte").alias("cte"), "ncoleta",
                             F.lit("cte").alias("origem"), F.lit(False).alias("liberado"), F.lit(PENDING).alias("status_cd"))


def released_rows(eligible: DataFrame, sellers: SellerAliases) -> DataFrame:
    """Sheet collections (``not_in_portal``) as released collections, under the display name of a known seller."""
    named = sellers.attach_display(sellers.attach(eligible, "fornecedor", "_key"), "_key", "_name")
    return named.select(F.lit(None).cast("bigint").alias("id"), F.coalesce("_name", "fornecedor").alias("seller"),
                        shown_doc("cte").alias("cte"), "ncoleta", F.lit("planilha").alias("origem"),
                        F.lit(True).alias("liberado"), F.lit(PENDING).alias("status_cd"))


def without_known(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Collections that share neither the collection number nor the document with a known one."""
    return (rows.join(portal_numbers(known), rows["ncoleta"] == F.col("_n"), "left_anti")
            .join(portal_docs(known), rows["cte"] == F.col("_d"), "left_anti"))


# -- request pre-fill -----------------------------------------------------------------

def invoice_suggestion(requests: DataFrame, sheet: DataFrame, base: DataFrame) -> DataFrame:
    """Pre-fill for typed invoice lists (columns id, notas).

    First the sheet collection (last line listing the invoice) of the first
    typed invoice found in the sheet; else the unified-base lines of those
    invoices (by invoice, else by the 9-digit document), taking per column
    the first non-blank value in typed order. ``encontradas`` counts the
    typed invoices found in the chosen source."""
    typed = requests.select("id", F.posexplode(F.split(K.number_list("notas"), "/")).alias("_pos", "_nf"))
    typed = typed.where(F.col("_nf").isNotNull() & (F.col("_nf") != ""))
    totals = typed.groupBy("id").agg(F.count(F.lit(1)).alias("total"))

    lines = sheet.select("linha", "ncoleta", "fornecedor", "transportadora", "cte", "data_coleta", "data_cte",
                         "agenda_cd", "status", F.split(F.coalesce("notas", F.lit("")), " / ").alias("_list"))
    sheet_nf = lines.select(F.explode(F.array_distinct(F.transform("_list", lambda m: K.strip_zeros(m))))
                            .alias("_nf"), F.struct(*[c for c in lines.columns]).alias("_line"))
    sheet_nf = sheet_nf.where(F.col("_nf") != "").groupBy("_nf").agg(
        F.max_by("_line", F.col("_line.linha")).alias("_line"))
    hit = (typed.join(sheet_nf, "_nf").groupBy("id")
           .agg(F.min_by("_line", F.col("_pos")).alias("_c")))
    found_in_sheet = (typed.join(hit, "id")
                      .where(F.array_contains(F.transform("_c._list", lambda m: K.strip_zeros(m)), F.col("_nf")))
                      .groupBy("id").agg(F.count(F.lit(1)).alias("_found_s")))

    b = base.select(K.strip_zeros(F.col("nota_fiscal_explode")).alias("_k1"),
                    K.strip_zeros(F.col("numero_documento_nove_posicoes")).alias("_k2"),
                    "ordem", "n_fornecedor", "transportadora", "cte", "data_coleta", "emissao_cte",
                    "data_entrega", "pl_ncoleta", "pl_status")
    by_nf = typed.join(b, typed["_nf"] == b["_k1"]).withColumn("_stage", F.lit(1))
    by_doc = typed.join(b, typed["_nf"] == b["_k2"]).withColumn("_stage", F.lit(2))
    cand = by_nf.unionByName(by_doc)
    best_stage = cand.groupBy("id").agg(F.min("_stage").alias("_stage"))
    cand = cand.join(best_stage, ["id", "_stage"])
    order = F.struct("_pos", "ordem")

    def first(c: str) -> Column:
        v = F.col(c)
        return F.min_by(v, F.when(v.isNotNull() & (F.trim(v.cast("string")) != ""), order)).alias(c)

    from_base = cand.groupBy("id").agg(
        first("n_fornecedor"), first("transportadora"), first("cte"), first("data_coleta"),
        first("emissao_cte"), first("data_entrega"), first("pl_ncoleta"), first("pl_status"),
        F.countDistinct("_nf").alias("_found_b"))

    r = (requests.select("id").join(totals, "id", "left").join(hit, "id", "left")
         .join(found_in_sheet, "id", "left").join(from_base, "id", "left"))
    sheet_hit = F.col("_c").isNotNull()

    def pick(s: Column, b_: Column) -> Column:
        return F.when(sheet_hit, s).otherwise(b_)

    return r.select(
        "id", F.coalesce("total", F.lit(0)).cast("bigint").alias("total"),
        F.coalesce(pick(F.col("_found_s"), F.col("_found_b")), F.lit(0)).cast("bigint").alias("encontradas"),
        F.when(sheet_hit, F.lit("planilha")).when(F.col("_found_b").isNotNull(), F.lit("base")).alias("fonte"),
        pick(F.col("_c.fornecedor"), F.col("n_fornecedor")).alias("seller"),
        pick(F.col("_c.transportadora"), F.col("transportadora")).alias("transportadora"),
        pick(F.col("_c.cte"), F.col("cte")).alias("cte"),
        pick(F.col("_c.data_coleta"), F.col("data_coleta")).alias("data_coleta"),
        pick(F.col("_c.data_cte"), F.col("emissao_cte")).alias("data_cte"),
        pick(F.col("_c.agenda_cd"), F.col("data_entrega")).alias("entrega_cd"),
        pick(F.col("_c.ncoleta"), F.col("pl_ncoleta")).alias("ncoleta"),
        pick(F.col("_c.status"), F.col("pl_status")).alias("status_planilha"))
