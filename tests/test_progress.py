"""Orders under way per day and their expected delivery, on rows written by hand."""

import datetime as dt

from rastro.operators import progress

SCHEMA = ("pedido_compra bigint, uf string, classe string, dt_pedido date, emissao date, data_coleta date, emissao_cte date, "
          "data_embarque date, data_entrega date, dt_faturamento date, dt_entrega date")


def day(n):
    return dt.date(2026, 1, 1) + dt.timedelta(days=n - 1)


def orders(spark, *rows):
    """Rows (order, state, class, {stage number: day of January})."""
    return spark.createDataFrame(
        [(order, uf, kind, *[day(dates[k]) if k in dates else None for k in range(1, 9)]) for order, uf, kind, dates in rows], SCHEMA)


def test_backlog_follows_each_order_through_its_stages(spark):
    table = orders(spark,
                   (1, "SP", "concluido", {1: 1, 2: 3, 8: 5}),
                   (2, "SP", "aberto", {1: -1, 4: 2, 3: 4}),         # a later stage is dated before an earlier one
                   (3, "SP", "cancelado", {1: 1}),
                   (4, "SP", "cancelado_presumido", {1: 1}),
                   (5, None, "concluido", {1: 3, 8: 3}),             # delivered on the order day: never under way
                   (6, None, "aberto", {2: 2}),                      # no order day
                   (7, None, "aberto", {1: 9}))                      # placed after the last day
    got = {(r.dia.day, r.etapa): (r.pedidos, r.idade_media) for r in progress.daily_backlog(table, day(1), day(5)).collect()}
    assert got == {(1, 1): (2, 1.0), (2, 1): (1, 1.0), (2, 4): (1, 3.0), (3, 2): (1, 2.0), (3, 4): (1, 4.0),
                   (4, 2): (1, 3.0), (4, 4): (1, 5.0), (5, 4): (1, 6.0)}


def test_forecast_takes_the_same_state_and_stage(spark):
    delivered = [(n, "SP", "concluido", {1: 1, 8: 1 + n}) for n in range(1, 11)]
    table = orders(spark, *delivered,
                   (20, None, "concluido", {2: 2, 8: 6}),
                   (21, None, "concluido", {2: 7, 8: 6}),            # delivered before its invoice: no span
                   (30, "SP", "aberto", {1: 10}),
                   (31, None, "aberto", {1: 10, 2: 12}),
                   (32, "RJ", "aberto", {1: 10}),
                   (33, "SP", "cancelado", {1: 10}),
                   (34, "SP", "aberto", {}))
    got = {r.pedido_compra: tuple(r)[1:] for r in progress.delivery_forecast(table).collect()}
    assert got == {30: ("SP", 1, 10, day(15), day(19)), 31: (None, 2, 1, day(16), day(16)), 32: ("RJ", 1, 0, None, None)}


def test_no_orders(spark):
    empty = orders(spark, (1, "SP", "aberto", {1: 1})).limit(0)
    assert progress.daily_backlog(empty, day(1), day(5)).collect() == []
    assert progress.delivery_forecast(empty).collect() == []
