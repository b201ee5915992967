"""Purchase orders on their way: how many are under way on each day, and when they should arrive.

Both take the classified orders of ``control.classified_orders``, one row per purchase order with its stage dates.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rastro.operators.derived import STAGES

#: Stage dates before the delivery, in stage order (stage 1 to 7).
ON_THE_WAY = [column for _, column in STAGES[:-1]]
NOT_CANCELLED = "classe not in ('cancelado', 'cancelado_presumido')"


def daily_backlog(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders under way at the end of each day by the stage reached, with their mean age in days.

    An order is in a stage from its date until a later stage has one. Only these entries and exits are counted and then
    summed up along the days, so an order costs the same however long it is under way."""
    end = F.lit(last + dt.timedelta(days=1))
    stays = F.array(*[
        F.struct(F.lit(k).alias("etapa"),
                 F.when(F.col(date).isNotNull(), F.greatest(date, "dt_pedido", F.lit(first))).alias("entry"),
                 F.least(*ON_THE_WAY[k:], "dt_entrega", end).alias("exit"))
        for k, date in enumerate(ON_THE_WAY, start=1)])
    placed = F.datediff("dt_pedido", F.lit(first))
    moves = (orders.where(NOT_CANCELLED).where("dt_pedido is not null")
             .select(placed.alias("placed"), F.inline(stays)).where("entry < exit")
             .select("etapa", "placed", F.explode(F.create_map("entry", F.lit(1), "exit", F.lit(-1))).alias("dia", "change")))
    changes = moves.groupBy("etapa", "dia").agg(
        F.sum("change").alias("orders"), F.sum(F.col("change") * F.col("placed")).alias("placed"))
    along = Window.partitionBy("etapa").orderBy("dia")
    # every stay ends, so the last day of a stage leaves no order and needs no next one
    levels = changes.select("etapa", F.col("dia").alias("since"), F.lead("dia").over(along).alias("next"),
                            F.sum("orders").over(along).alias("pedidos"), F.sum("placed").over(along).alias("placed"))
    days = levels.where("pedidos > 0").select(
        F.explode(F.sequence("since", F.date_sub("next", 1))).alias("dia"), "etapa", "pedidos", "placed")
    age = (F.datediff("dia", F.lit(first)) * F.col("pedidos") - F.col("placed")) / F.col("pedidos")
    return days.select("dia", "etapa", "pedidos", age.alias("idade_media"))


def delivery_spans(orders: DataFrame) -> DataFrame:
    """Per state and stage: how many delivered orders had the stage (casos), and the days to delivery that half of them
    (half) and nine tenths of them (most) did not exceed. Spans are counted by length first, so no group is sorted whole."""
    spans = F.array(*[F.struct(F.lit(k).alias("etapa"), F.datediff("dt_entrega", date).alias("days"))
                      for k, date in enumerate(ON_THE_WAY, start=1)])
    lengths = (orders.select("uf", F.inline(spans)).where("days >= 0")
               .groupBy("uf", "etapa", "days").agg(F.count("*").alias("n")))
    group = Window.partitionBy("uf", "etapa")
    reached = lengths.select("uf", "etapa", "days", F.sum("n").over(group.orderBy("days")).alias("within"),
                             F.sum("n").over(group).alias("casos"))
    return reached.groupBy("uf", "etapa").agg(
        F.max("casos").alias("casos"),
        F.min(F.expr("if(2 * within >= casos, days, null)")).alias("half"),
        F.min(F.expr("if(10 * within >= 9 * casos, days, null)")).alias("most"))


def delivery_forecast(orders: DataFrame) -> DataFrame:
    """Expected (previsto) and latest likely (limite) delivery day of every open order, from the time that delivered orders
    of the same state took from the stage it has reached. Without such orders both are null."""
    history = delivery_spans(orders).withColumnRenamed("uf", "known_uf").withColumnRenamed("etapa", "known_etapa")
    latest_first = list(enumerate(ON_THE_WAY, start=1))[::-1]
    waiting = orders.where("dt_entrega is null").where(NOT_CANCELLED).select(
        "pedido_compra", "uf", F.coalesce(*[F.when(F.col(date).isNotNull(), k) for k, date in latest_first]).alias("etapa"),
        F.coalesce(*[date for _, date in latest_first]).alias("since")).where("etapa is not null")
    same = F.col("uf").eqNullSafe(F.col("known_uf")) & (F.col("etapa") == F.col("known_etapa"))
    return waiting.join(history, same, "left").select(
        "pedido_compra", "uf", "etapa", F.ifnull("casos", F.lit(0)).cast("bigint").alias("casos"),
        F.date_add("since", F.col("half")).alias("previsto"), F.date_add("since", F.col("most")).alias("limite"))
