"""Parsers, text helpers and predicates on small made-up rows, including odd ones."""

import datetime as dt
from decimal import Decimal


from viaduct.functions import (
    blank_to_null,
    byte_length,
    char_length,
    contains_any,
    duration_days,
    equals_ignoring_case_accents,
    fold,
    has_bad_shape,
    net_total,
    parse_dayfirst_date,
    parse_int,
    parse_locale_decimal,
    place_label,
)


def _one_col(spark, values):
    return spark.createDataFrame([(v,) for v in values], "s string")


def test_parse_locale_decimal(spark):
    cases = {
        "1.234,50": (Decimal("1234.50"), True),
        ",5": (Decimal("0.50"), True),
        "99.999.999,99": (Decimal("99999999.99"), True),
        "1234.50": (Decimal("123450.00"), True),
        "1,005": (Decimal("1.01"), True),
        "-1,005": (Decimal("-1.01"), True),
        "  7,00 ": (Decimal("7.00"), True),
        "abc": (None, False),
        "1,2,3": (None, False),
        "R$ 1,00": (None, False),
        "99.999.999,995": (None, False),
        "NaN": (None, False),
        "-": (None, False),
        "+1,00": (None, False),
        "": (None, True),
        "   ": (None, True),
        None: (None, True),
    }
    p = parse_locale_decimal("s")
    got = {r.s: (r.v, r.ok) for r in _one_col(spark, list(cases)).select("s", p.value.alias("v"), p.valid.alias("ok")).collect()}
    assert got == cases


def test_parse_dayfirst_date(spark):
    cases = {
        "30/06/2025": (dt.date(2025, 6, 30), True),
        "1/2/2025": (dt.date(2025, 2, 1), True),
        " 01/02/2025": (dt.date(2025, 2, 1), True),
        "29/02/2024": (dt.date(2024, 2, 29), True),
        "31/02/2025": (None, False),
        "00/00/0000": (None, False),
        "01/01/0000": (None, False),
        "2025-06-30": (None, False),
        "01/02/25": (None, False),
        "001/02/2025": (None, False),
        "": (None, True),
        None: (None, True),
    }
    p = parse_dayfirst_date("s")
    got = {r.s: (r.v, r.ok) for r in _one_col(spark, list(cases)).select("s", p.value.alias("v"), p.valid.alias("ok")).collect()}
    assert got == cases


def test_parse_int(spark):
    cases = {"01": (1, True), "-1": (-1, True), "999": (999, True), " 3 ": (3, True), "1a": (None, False),
             "": (None, False), None: (None, False), "1.0": (None, False), "99999999999": (None, False)}
    p = parse_int("s")
    got = {r.s: (r.v, r.ok) for r in _one_col(spark, list(cases)).select("s", p.value.alias("v"), p.valid.alias("ok")).collect()}
    assert got == cases


def test_blank_to_null_trims_spaces_only(spark):
    rows = _one_col(spark, [" DIÁRIAS ", "   ", "", None, "\tx\t", " a b "]).select("s", blank_to_null("s").alias("c")).collect()
    assert {r.s: r.c for r in rows} == {" DIÁRIAS ": "DIÁRIAS", "   ": None, "": None, None: None, "\tx\t": "\tx\t", " a b ": "a b"}


def test_fold_ignores_case_and_accents_but_keeps_spaces(spark):
    rows = _one_col(spark, ["ÓBIDOS", "Ação", " Paris", "São Paulo"]).select("s", fold("s").alias("k")).collect()
    assert {r.s: r.k for r in rows} == {"ÓBIDOS": "obidos", "Ação": "acao", " Paris": " paris", "São Paulo": "sao paulo"}


def test_lengths_bytes_and_chars(spark):
    rows = _one_col(spark, ["ã" * 600, "", None, "abc"]).select(byte_length("s").alias("b"), char_length("s").alias("c")).collect()
    assert [(r.b, r.c) for r in rows] == [(1200, 600), (0, 0), (None, None), (3, 3)]


def test_net_total_and_duration(spark):
    df = spark.createDataFrame(
        [(Decimal("1000.00"), Decimal("2000.50"), Decimal("100.00"), Decimal("0.00")),
         (Decimal("900.00"), None, Decimal("0.00"), Decimal("0.00")),
         (Decimal("99999999.99"), Decimal("1.00"), Decimal("0.00"), Decimal("0.00")),
         (Decimal("0.00"), Decimal("0.00"), Decimal("0.00"), Decimal("50.00"))],
        "a decimal(10,2), b decimal(10,2), c decimal(10,2), d decimal(10,2)")
    got = [r.t for r in df.select(net_total("a", "b", "c", "d").alias("t")).collect()]
    assert got == [Decimal("3100.50"), None, None, Decimal("-50.00")]
    dates = spark.createDataFrame([(dt.date(2025, 3, 1), dt.date(2025, 3, 5)), (dt.date(2025, 3, 10), dt.date(2025, 3, 10)),
                                   (dt.date(2025, 3, 10), dt.date(2025, 3, 1)), (None, dt.date(2025, 1, 1))], "s date, e date")
    assert [r.d for r in dates.select(duration_days("s", "e").alias("d")).collect()] == [4, 0, -9, None]


def test_predicates(spark):
    df = spark.createDataFrame(
        [(" informacoes PROTEGIDAS por sigilo ", "1/2/2025"), ("Dado protegido", "01/02/2025"), (None, None),
         ("Informações  protegidas por sigilo", "31/02/2025"), ("SIGILOSO", " 01/02/2025")],
        "t string, d string")
    rows = df.select(
        equals_ignoring_case_accents("t", "Informações protegidas por sigilo").alias("eq"),
        contains_any("t", ["sigilo", "protegid"]).alias("any"),
        has_bad_shape("d").alias("bad"),
    ).collect()
    assert [tuple(r) for r in rows] == [
        (True, True, True), (False, True, False), (False, False, False), (False, True, False), (False, True, True)]


def test_place_label_keeps_blanks_and_nulls(spark):
    df = spark.createDataFrame([("Paris", ""), ("", "PE"), (None, "PE"), ("Recife", None)], "c string, s string")
    assert [r.l for r in df.select(place_label("c", "s").alias("l")).collect()] == ["Paris/", "/PE", None, None]


def test_values_with_a_trailing_line_break_are_rejected(spark):
    from viaduct.functions.parse import parse_dayfirst_date, parse_int, parse_locale_decimal
    from viaduct.functions.predicates import STRICT_DATE_SHAPE

    for end, fits in (("", True), ("\n", False), ("\r\n", False)):
        df = spark.createDataFrame([("1,00" + end, "1" + end, "01/02/2025" + end)], "money string, n string, day string")
        row = df.select(parse_locale_decimal("money").valid, parse_int("n").valid, parse_dayfirst_date("day").valid, df["day"].rlike(STRICT_DATE_SHAPE)).first()
        assert list(row) == [fits] * 4
