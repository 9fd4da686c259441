"""Hand-computed cases for the column expressions."""

import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from dugout.functions import forecast as fc
from dugout.functions import games
from dugout.functions import text as tx


def values(spark, rows, expr, schema="x string"):
    df = spark.createDataFrame([(r,) for r in rows], schema)
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_clean_numeric_drops_every_non_digit(spark):
    got = values(spark, ["72 F", "8 mph", "12.5 %", "$3,400", "", None, "1.2.3", ".", "-2.5", "NaN"], tx.clean_numeric)
    assert got == [72.0, 8.0, 12.5, 3400.0, None, None, None, None, 2.5, None]


def test_clean_numeric_can_keep_the_sign(spark):
    assert values(spark, ["-2.5", "-3 F"], lambda c: tx.clean_numeric(c, keep_sign=True)) == [-2.5, -3.0]


def test_clean_number_drops_sign_and_nan(spark):
    got = values(spark, [-1.5, 0.00001, float("nan"), None], tx.clean_number, "x double")
    assert got == [1.5, 0.00001, None, None]


def test_invert_name_follows_the_positional_rule(spark):
    got = values(spark, ["Doe Jr., John", "Doe,John", "Solo", "", None, "Ødegaard, Åse"], tx.invert_name)
    assert got == ["John Doe Jr.", "ohn Doe", "olo Sol", " ", None, "Åse Ødegaard"]


def test_invert_name_can_keep_names_without_comma(spark):
    got = values(spark, ["Doe, John", "Solo", None], lambda c: tx.invert_name(c, keep_without_comma=True))
    assert got == ["John Doe", "Solo", None]


def test_normalize_key_strips_one_trailing_zero(spark):
    assert values(spark, ["123.0", "sa123", "123", None, "1.0.0"], tx.normalize_key) == ["123", "sa123", "123", None, "1.0"]


def test_extract_between_needs_both_markers(spark):
    got = values(
        spark,
        ["a<s>mid<e>b<e>", "no start<e>", "<s>no end", None, "<e>before<s>x<e>"],
        lambda c: tx.extract_between(c, "<s>", "<e>"),
    )
    assert got == ["mid", None, None, None, "x"]


def test_repair_delimiters_replaces_left_to_right_once(spark):
    got = values(spark, ["a;;;;;b", "a;;;;;;b", "a" + ";" * 10 + "b", "a;;;;b", None], tx.repair_delimiters)
    assert got == ["a;;;;b", "a;;;;;b", "a" + ";" * 8 + "b", "a;;;;b", None]


def test_strip_opponent_prefix(spark):
    assert values(spark, ["@ BBB", "vs BBB", "BBB", None], tx.strip_opponent_prefix) == ["BBB", "BBB", "BBB", None]


def test_classify_position(spark):
    assert values(spark, ["1", "7", "", None, "1.0", "x"], tx.classify_position) == ["p", "h", "h", "h", "p", "h"]


def test_dates_are_strict(spark):
    assert values(spark, ["20260927", "2026927", "20260230", None, "x"], tx.parse_log_date) == [
        datetime.date(2026, 9, 27), None, None, None, None
    ]
    assert values(spark, ["2026-09-27", "20260927", "2026-02-30"], tx.parse_iso_date) == [datetime.date(2026, 9, 27), None, None]


def test_null_if_token_is_exact(spark):
    got = values(spark, ["", "N/A", "NA", "null", "NULL", "nan", "NaN", " NA", "na", "x"], tx.null_if_token)
    assert got == [None] * 7 + [" NA", "na", "x"]


def test_encode_wind_effect(spark):
    got = values(spark, ["Out to RF", "In from CF", "out to rf", "Varies", "", None, "Out to RF "], fc.encode_wind_effect)
    assert got == [1.0, -1.0, 0.0, 0.0, 0.0, 0.0, 0.0]


def test_compass_to_field(spark):
    got = values(spark, ["s", "sse", "ese", "ssw", "nw", "w", "e", "xyz", "q", None], fc.compass_to_field)
    assert got == ["Out to CF", "Out to LF", "Out to LF", "Out to RF", "In from LF", "L to R", "R to L", None, None, None]


def test_eastern_game_time_takes_every_game_as_pm(spark):
    got = values(spark, ["12:35 EDT", "7:10 PDT", "11:05 EDT", "6:40 MST", "7:05 CDT", "8:40", "late"], fc.eastern_game_time)
    assert got == [Decimal("12.35"), Decimal("22.10"), Decimal("23.05"), Decimal("18.40"), Decimal("20.05"), Decimal("20.40"), None]


def test_wind_speed(spark):
    assert values(spark, ["SSW 12 mph", "Calm", "N 7 mph gusts", None], fc.parse_wind_speed) == [12, None, 7, None]


def test_resolve_venue_and_batting_side(spark):
    df = spark.createDataFrame(
        [("h", "aaa", "bbb", "B", "L"), ("a", "aaa", "bbb", "B", "R"), (None, "aaa", "bbb", "B", None), ("H", "aaa", "bbb", "L", "L")],
        "h_a string, team string, oppt string, hand string, arm string",
    )
    rows = df.select(games.resolve_venue("h_a", "team", "oppt"), games.resolve_batting_side("hand", "arm")).collect()
    assert [tuple(r) for r in rows] == [("aaa", "R"), ("bbb", "L"), ("bbb", "B"), ("bbb", "L")]


def test_phrase_near_start_looks_inside_the_window(spark):
    head = "Away at Home \u0096 7:05 EDT - Park"
    blocks = [head + " x" * 10 + " may neutralize some weather", head + " " + "y" * 600 + " may neutralize some weather", "no markers"]
    assert values(spark, blocks, lambda c: fc.phrase_near_start(c, fc.ROOF_PHRASE)) == [True, False, False]


@pytest.mark.parametrize("label,expected", [("Temp", ["73", "71"] + ["70"] * 7), ("Humidity", ["40", "45"] + ["50"] * 7)])
def test_row_cells_reads_nine_cells(spark, label, expected):
    row = {
        "Temp": "<tr><td>Temp:</td><td>73&deg;</td><td>71&deg;</td>" + "<td>70&deg;</td>" * 7 + "</tr>",
        "Humidity": "<tr><td>Humidity:</td><td>40%</td><td> 45% </td>" + "<td>50%</td>" * 7 + "</tr>",
    }[label]
    assert values(spark, [row, "<td>Temp:</td><td>1</td>"], lambda c: fc.row_cells(c, label)) == [expected, None]


def test_cleaning_and_names_match_python_rules_on_random_text(spark):
    import random
    import re

    rng = random.Random(11)
    alphabet = "0123456789..-, %FmphÁé\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 8))) for _ in range(3000)]

    def clean(s):
        kept = re.sub(r"[^0-9.]", "", s)
        try:
            return float(kept) if kept else None
        except ValueError:
            return None

    def invert(s):
        a = s.find(",")
        return s[a + 2 :] + " " + s[:a]

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, x string")
    rows = df.select("i", tx.clean_numeric(F.col("x")).alias("c"), tx.invert_name(F.col("x")).alias("n")).collect()
    for r in rows:
        assert r.c == clean(texts[r.i]), texts[r.i]
        assert r.n == invert(texts[r.i]), texts[r.i]
