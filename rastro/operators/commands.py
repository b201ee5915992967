"""Current state from command logs.

The portal's mutable tables are rebuilt by replaying their command logs.

* Cancellations are last-writer-wins per purchase order: the state is the
  command with the greatest (ts, command_id), found with ``max_by`` - an
  aggregate with a map-side partial step, so a purchase order with millions
  of commands is combined on the map side and never gathered in one place.

* The collection workflow (release / block / seen / collected / received /
  undo) is a state machine whose transitions depend on the current state, so
  it needs the commands in order. A stretch of commands is folded into a *table*: for each state
  before it, the state after it, the number of rejected commands and the effect on each time field
  (keep / set to a time / clear). Tables of adjacent stretches compose, so commands are first folded by
  (collection, hour), in parallel, and the hours of a collection are then composed in order. Only the time, number and
  word of a command are shuffled. Whether a collection's carrier takes status commands is part of the state, so the fold
  does not need the collections.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# -- hand cancellations ---------------------------------------------------------

CANCEL, UNDO = "cancelar", "desfazer"


def cancel_fold(commands: DataFrame) -> DataFrame:
    """Hand-cancelled purchase orders: those whose last valid command, by
    (ts, command_id), is a cancellation. Other words are ignored; repeated
    identical rows change nothing."""
    c = commands.withColumn("_a", F.lower(F.trim("action"))).where(F.col("_a").isin(CANCEL, UNDO))
    last = c.groupBy("pedido_compra").agg(F.max_by(
        F.struct(F.col("_a").alias("a"), F.col("usuario").alias("u"), F.col("ts").alias("t")),
        F.struct("ts", "command_id")).alias("l"))
    return last.where(F.col("l.a") == CANCEL).select(
        "pedido_compra", F.col("l.u").alias("cancelado_por"), F.col("l.t").alias("cancelado_em"))


# -- collection workflow ---------------------------------------------------------

PENDING, COLLECTED, RECEIVED = "pendente", "coletado", "recebido"
# Carrier whose collections take warehouse status commands.
STATUS_CARRIER = "AEROVALE"
BLOCKED, RELEASED, SEEN = "bloqueado", "liberado", "visto"
KEEP, SET, CLEAR = 0, 1, 2
FIELDS = ("liberado_em", "visto_cd_em", "coletado_em", "recebido_em")
BUCKET = "hour"

#: (takes status commands, release, warehouse status). Without status commands a collection stays pending.
STATES = ([(False, release, PENDING) for release in (BLOCKED, RELEASED, SEEN)]
          + [(True, release, status) for release in (BLOCKED, RELEASED, SEEN) for status in (PENDING, COLLECTED, RECEIVED)])
WORDS = ("liberar", "bloquear", "visto", "coletado", "recebido", "desfazer")
#: Status commands: (word, status before) -> status after and effects on the time fields.
STATUS_STEPS = {
    ("coletado", PENDING): (COLLECTED, {"coletado_em": SET}),
    ("recebido", PENDING): (RECEIVED, {"coletado_em": SET, "recebido_em": SET}),
    ("recebido", COLLECTED): (RECEIVED, {"recebido_em": SET}),
    ("desfazer", RECEIVED): (COLLECTED, {"recebido_em": CLEAR}),
    ("desfazer", COLLECTED): (PENDING, {"coletado_em": CLEAR}),
}
TABLE = ("array<struct<after:int,rejected:bigint," + ",".join(f"k_{f}:int,v_{f}:timestamp" for f in FIELDS) + ">>")


def step(word: str, state: tuple[bool, str, str]) -> tuple[tuple[bool, str, str], int, dict[str, int]]:
    """State after one command, whether it is rejected, and its effects on the time fields."""
    takes_status, release, status = state
    if word == "liberar":
        return (takes_status, RELEASED, status), 0, {"liberado_em": SET, "visto_cd_em": CLEAR}
    if word == "bloquear":
        return (takes_status, BLOCKED, status), 0, {"liberado_em": CLEAR, "visto_cd_em": CLEAR}
    if word == "visto":
        return ((takes_status, SEEN, status), 0, {"visto_cd_em": SET}) if release == RELEASED else (state, 0, {})
    if takes_status and release != BLOCKED and (word, status) in STATUS_STEPS:
        after, effects = STATUS_STEPS[word, status]
        return (takes_status, release, after), 0, effects
    return state, 1, {}


def _steps_sql() -> str:
    """All steps as a constant: by word (unknown ones last), then by state."""
    def one(word: str, state: tuple[bool, str, str]) -> str:
        after, rejected, effects = step(word, state)
        return f"struct({STATES.index(after)} as after, {rejected} as rejected, " + ", ".join(
            f"{effects.get(f, KEEP)} as k_{f}" for f in FIELDS) + ")"

    return "array(" + ", ".join(f"array({', '.join(one(w, s) for s in STATES)})" for w in (*WORDS, "")) + ")"


def _nothing_sql() -> str:
    """The table of no command."""
    fields = ", ".join(f"{KEEP}, cast(null as timestamp)" for _ in FIELDS)
    return f"cast(array({', '.join(f'struct({k}, 0L, {fields})' for k in range(len(STATES)))}) as {TABLE})"


def _then_sql(table: str, following: str, time: str) -> str:
    """``table`` followed by a step or table, where a time field that is set takes the value ``time`` (with {f} for its name)."""
    then = f"element_at({following}, e.after + 1)"
    fields = ", ".join(f"if({then}.k_{f} = {KEEP}, e.k_{f}, {then}.k_{f}) as k_{f}, if({then}.k_{f} = {KEEP}, e.v_{f}, "
                       f"if({then}.k_{f} = {SET}, {time.format(then=then, f=f)}, null)) as v_{f}" for f in FIELDS)
    return f"transform({table}, e -> struct({then}.after as after, e.rejected + {then}.rejected as rejected, {fields}))"


def numbered(commands: DataFrame) -> DataFrame:
    """Commands by collection and hour: collection_id, hora, and comando with its time, number and word."""
    word = F.coalesce(F.nullif(F.array_position(F.lit(list(WORDS)), F.lower(F.trim("command"))), F.lit(0)), F.lit(len(WORDS) + 1))
    return commands.select("collection_id", F.date_trunc(BUCKET, "ts").alias("hora"),
                           F.struct("ts", "command_id", word.cast("int").alias("word")).alias("comando"))


def hour_commands(commands: DataFrame) -> DataFrame:
    """The different commands of each collection and hour; repeated rows count once."""
    return numbered(commands).groupBy("collection_id", "hora").agg(F.collect_set("comando").alias("comandos"))


def hour_tables(hours: DataFrame) -> DataFrame:
    """Each hour's commands, in the order of (ts, command_id), as one table."""
    after = _then_sql("t", f"element_at({_steps_sql()}, x.word)", "x.ts")
    return hours.select("collection_id", "hora", F.expr(
        f"aggregate(array_sort(comandos), {_nothing_sql()}, (t, x) -> {after})").alias("tabela"))


def collection_tables(hours: DataFrame) -> DataFrame:
    """The tables of each collection's hours, composed in order: id, tabela."""
    after = _then_sql("t", "x.tabela", "{then}.v_{f}")
    in_order = hours.groupBy("collection_id").agg(F.array_sort(F.collect_list(F.struct("hora", "tabela"))).alias("horas"))
    return in_order.select(F.col("collection_id").alias("id"),
                           F.expr(f"aggregate(horas, {_nothing_sql()}, (t, x) -> {after})").alias("tabela"))


def final_states(collections: DataFrame, tables: DataFrame) -> DataFrame:
    """Workflow state of every collection after all that its table holds.

    Start: pending, not released, nothing seen, no times."""
    takes_status = F.coalesce(F.upper("transportadora").contains(STATUS_CARRIER), F.lit(False))
    first = F.when(takes_status, STATES.index((True, BLOCKED, PENDING))).otherwise(STATES.index((False, BLOCKED, PENDING)))
    out = (collections.select("id", first.alias("first")).join(tables, "id", "left")
           .select("id", "first", F.get("tabela", F.col("first")).alias("e")))
    state = F.coalesce("e.after", "first")
    return out.select(
        "id", F.get(F.lit([status for _, _, status in STATES]), state).alias("status_cd"),
        F.get(F.lit([release != BLOCKED for _, release, _ in STATES]), state).alias("liberado"),
        *[F.when(F.col(f"e.k_{f}") == SET, F.col(f"e.v_{f}")).alias(f) for f in FIELDS],
        F.coalesce("e.rejected", F.lit(0)).cast("bigint").alias("rejeitados"))


def workflow_replay(collections: DataFrame, commands: DataFrame) -> DataFrame:
    """Final workflow state of every collection after its commands.

    Commands apply in (ts, command_id) order; identical repeated rows count once; the command
    word is trimmed and lower-cased; status commands need a released
    collection of the status carrier. Returns one row per collection id with
    the state and every time field, plus the number of rejected commands.
    """
    return final_states(collections, collection_tables(hour_tables(hour_commands(commands))))


def status_replay(collections: DataFrame, commands: DataFrame) -> DataFrame:
    r = workflow_replay(collections, commands)
    return r.select("id", "status_cd", "coletado_em", "recebido_em", "rejeitados")


def release_flags(collections: DataFrame, commands: DataFrame) -> DataFrame:
    r = workflow_replay(collections, commands)
    return r.select("id", "liberado", "liberado_em", "visto_cd_em")
