"""Column expressions on small rows built here, including odd ones."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from rastro.functions import cells, keys
from rastro.functions.dates import parse_instant
from rastro.functions.sellers import SellerAliases


def one_col(spark, values, expr, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_invoice_key(spark):
    got = one_col(spark, ["0001580558", "1580558", "NF-000123456", "", "000", None, "12345678901"],
                  keys.invoice_key)
    assert got == ["0001580558", "0001580558", "0000123456", None, None, None, "12345678901"]


def test_invoice_keys_of_cell(spark):
    got = one_col(spark, ["NF 001, 0023/4", "002920651/ 02920652", None, "x0"], keys.invoice_keys_of_cell)
    assert got == [["0000000001", "0000000023", "0000000004"], ["0002920651", "0002920652"], [], []]


def test_parse_text(spark):
    assert one_col(spark, [" 147117.0 ", "abc ", "   ", None, "12.50"], cells.parse_text) == [
        "147117", "abc", None, None, "12.50"]


def test_parse_number(spark):
    got = one_col(spark, ["R$ 1.234,50", "12,5 kg", "DIAS DE ATRASO: -2", "abc", None, "1234.5"],
                  cells.parse_number)
    assert got == [1.234, 12.5, -2.0, None, None, 1234.5]


def test_parse_date(spark):
    got = one_col(spark, ["2026-01-06 00:00:00", "13/10/2026", "5/8/2026", "46267", "31/02/2026",
                          "a definir", None, "2026-02-31", "19999"], cells.parse_date)
    serial = dt.date(1899, 12, 30) + dt.timedelta(days=46267)
    assert got == [dt.date(2026, 1, 6), dt.date(2026, 10, 13), dt.date(2026, 8, 5), serial,
                   None, None, None, None, None]


def test_int_prefix(spark):
    assert one_col(spark, ["12abc", "abc", " -7", None, "140002"], cells.int_prefix) == [12, 0, -7, 0, 140002]


def test_parse_instant(spark):
    got = one_col(spark, ["2026-08-10T17:42:13.000Z", "2026-08-10 17:42:13", "nope", None], parse_instant)
    assert got[0] == got[1] == dt.datetime(2026, 8, 10, 17, 42, 13)
    assert got[2:] == [None, None]


ALIASES = [(1, "MON", "Mon", "MONMONXA", 1), (2, "MON", "Mon", "PORTO CORVIA", 2), (3, "DRIB", "Drib", "DRIB", 3),
           (4, "DRIBN", "Dribnorte", "DRIBNORTE", 4)]


@pytest.mark.parametrize("more", [0, 600])
def test_first_alias_by_priority_wins(spark, more):
    others = [(10 + k, f"K{k}", f"Seller {k}", f"UNUSED NAME {k}", 10 + k) for k in range(more)]
    aliases = spark.createDataFrame(ALIASES + others, "alias_id bigint, seller_key string, display_name string, "
                                             "alias string, priority int")
    names = ["Monmonxa ", "porto corvia ltda", "DRIBNORTE SA", "drib", None, "other"]
    df = spark.createDataFrame([(i, n) for i, n in enumerate(names)], "i int, name string")
    got = SellerAliases(aliases).attach(df, "name", "k").orderBy("i").collect()
    # the shorter key DRIB is contained in DRIBNORTE and wins by priority
    assert [r["k"] for r in got] == ["MON", "MON", "DRIB", "DRIB", None, None]
