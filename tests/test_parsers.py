"""Payload parsers: hand-written payloads and round trips from stored rows.

All payload bodies below are made up for the tests; they only mimic the
markers and delimiters of the real pages.
"""

import csv
import datetime
import io
from decimal import Decimal

from pyspark.sql import functions as F

from dugout.catalog import Catalog
from dugout.schemas import  PAYLOADS_SCHEMA
from dugout.sources import betting_lines as bl
from dugout.sources import weather_page as wp
from dugout.sources.payloads import classify_payloads, payload_rejects
from tests.compare import canon
from tests.conftest import data_dir

RUN = datetime.date(2026, 9, 27)


def payloads(spark, items):
    rows = [(pid, table, RUN, datetime.datetime(2026, 9, 27, 8), body) for pid, table, body in items]
    return spark.createDataFrame(rows, PAYLOADS_SCHEMA)


def as_bytes(text: str) -> bytes:
    return text.encode("latin-1")


def multiset(rows):
    from collections import Counter

    return Counter(tuple(canon(v) for v in r) for r in rows)


def test_salary_page_without_end_marker_is_rejected(spark):
    body = "<P>semicolons(;)</P><hr><P>a;b\n1;2\n"
    rejects = payload_rejects(payloads(spark, [("s1", "fanduels", as_bytes(body)), ("s2", "fanduels", b"")]))
    assert sorted(r.payload_id for r in rejects.collect()) == ["s1", "s2"]


def test_betting_lines_accept_both_line_keys_and_skip_a_cut_record(spark):
    body = (
        '<script>window.lines = [{"time":"7:05","team":"AAA","opponent":"@ BBB","line":"-1.5","moneyline":"-140",'
        '"overunder":8.5,"projected":4.6,"projectedchange":{"value":-0.2}},'
        '{"time":"7:05","team":"BBB","opponent":"vs AAA","line:":"+1.5","moneyline":"+205",'
        '"overunder":8.5,"projected":3.9,"projectedchange":null},'
        '{"time":"4:10","team":"CCC","opponent":"@ DDD","line:":"+1.5","projectedchange":{"value":0.1'
    )
    rows = bl.betting_lines(classify_payloads(payloads(spark, [("v1", "vegas_lines", as_bytes(body))])))
    got = [tuple(r)[1:9] for r in rows.orderBy("record_no").collect()]
    assert got == [(1, "AAA", "BBB", -1.5, -140, 8.5, 4.6, -0.2), (2, "BBB", "AAA", 1.5, 205, 8.5, 3.9, None)]


def cells(vals):
    return "".join(f"<td>{v}</td>" for v in vals)


def pad(vals, fill):
    return list(vals) + [fill] * (9 - len(vals))


def _block(heading, extra="", wind="SSW 12 mph", code="beta/ssw", hours=("6 PM", "7 PM")):
    return (
        f'<a target="_blank" class="weather">{heading}</a>{extra}\n'
        f'<td>Wind: <br>{wind}<br></td><td><img src="/weather/wind/{code}.gif"></td>\n'
        f"<tr><td>Time:</td>{cells(pad(hours, '9 PM'))}</tr>\n"
        f"<tr><td>Temp:</td>{cells(pad(['73&deg;', '71&deg;'], '70&deg;'))}</tr>\n"
        f"<tr><td>Humidity:</td>{cells(pad(['40%', '45%'], '50%'))}</tr>\n"
        f"<tr><td>Feels like:</td>{cells(pad(['72&deg;', '70&deg;'], '69&deg;'))}</tr>\n"
        f"<tr><td>Condition:</td>{cells(pad(['Sunny', 'Clear'], 'Rain'))}</tr>\n"
        f"<tr><td>Precip%:</td>{cells(pad(['0%', '10%'], '20%'))}</tr>\n"
        f"<tr><td>Wind:</td>{cells(pad(['SW 10', 'SW 11'], 'SW 9'))}</tr>\n"
    )


def test_weather_page(spark):
    body = (
        "<html><h1>Forecasts</h1>"
        + _block("Alpha Ants at Beta Bears \x96 7:05 CDT - Beta Park")
        + _block("Gamma at Delta Domes \x96 1:10 EDT - Dome", " The weather details are not relevant here.")
        + _block("Eps at Zeta Roofs \x96 4:05 PDT - Roof Park", " Its roof may neutralize some weather.", hours=("1 PM", "2 PM"))
        + _block("Eta at San Francisco Giants \x96 1:05 PDT - Bay", code="sf/xyz")
        + '<a target="_blank" class="weather">Cut at Off \x96 7:05'
    )
    rows = wp.weather_rows(classify_payloads(payloads(spark, [("w1", "weather_today", as_bytes(body))])))
    got = {r.team: r for r in rows.collect()}
    assert set(got) == {"Beta Bears", "Delta Domes", "Zeta Roofs", "San Francisco Giants"}
    b = got["Beta Bears"]
    assert (b.game_time, b.temp, b.humidity, b.feels_like, b.w_condition, b.precip_perc, b.w_speed, b.w_dir) == (
        Decimal("20.05"), 71.0, 45.0, 70.0, "Clear", 10.0, 12, "Out to RF"
    )
    d = got["Delta Domes"]
    assert (d.temp, d.humidity, d.feels_like, d.w_condition, d.precip_perc, d.w_speed, d.w_dir) == (80.0, 50.0, 80.0, "Dome", 0.0, 0, "N/A")
    z = got["Zeta Roofs"]
    assert (z.temp, z.w_condition, z.precip_perc, z.w_speed, z.w_dir, z.game_time) == (73.0, "Roof", 0.0, 0, "N/A", Decimal("19.05"))
    s = got["San Francisco Giants"]
    assert (s.w_condition, s.w_speed, s.w_dir) == ("Roof", 0, "N/A")


def test_every_payload_is_parsed_or_rejected(spark):
    classified = classify_payloads(Catalog(spark, f"{data_dir()}/sf0.01").table("payloads"))
    counts = classified.groupBy(F.col("reason").isNull().alias("ok")).count().collect()
    assert sum(r["count"] for r in counts) == Catalog(spark, f"{data_dir()}/sf0.01").table("payloads").count()
