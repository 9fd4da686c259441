"""The Spark parsers against plain-Python parsers of the same formats, on the stored payloads.

The Python versions read one payload at a time with string methods, csv and
json, following the format rules directly; they are slow and only meant as
an independent check.
"""

import csv
import datetime
import io
import json
import re
from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from dugout.catalog import Catalog
from dugout.schemas import NA_TOKENS, TABLE_SCHEMAS
from dugout.sources import betting_lines as bl
from dugout.sources import weather_page as wp
from dugout.sources.payloads import classify_payloads
from tests.compare import canon
from tests.conftest import data_dir

SETS = ["sf0.1", "odd"]


def stored_payloads(folder):
    table = pq.read_table(f"{folder}/payloads.parquet").to_pylist()
    return [(p["payload_id"], p["source_table"], p["run_date"], None if p["body"] is None else p["body"].decode("latin-1")) for p in table]


def accepted_ids(spark, folder, tables):
    classified = classify_payloads(Catalog(spark, folder).table("payloads"))
    rows = classified.where(classified.reason.isNull() & classified.source_table.isin(*tables)).select("payload_id").collect()
    return {r.payload_id for r in rows}


def lines_of(text):
    return [x for x in re.split(r"\r?\n", text) if x.strip() != ""]


def typed(value, kind):
    if value is None or value in NA_TOKENS:
        return None
    if kind == "string":
        return value
    try:
        if kind == "bigint":
            return int(value.strip()) if re.fullmatch(r"\s*[+-]?\d+\s*", value) else None
        number = float(value)
        return None if number != number else number
    except ValueError:
        return None


def kinds(table):
    return [f.dataType.simpleString() for f in TABLE_SCHEMAS[table].fields]


def spark_rows(df, drop=()):
    return Counter(tuple(canon(v) for v in r) for r in df.drop(*drop).collect())


def python_rows(rows):
    return Counter(tuple(canon(v) for v in r) for r in rows)


def number(v, cast=float):
    if v is None:
        return None
    try:
        return cast(float(v)) if cast is int and float(v).is_integer() else cast(v)
    except (TypeError, ValueError):
        return None


@pytest.mark.parametrize("tables", SETS)
def test_betting_lines(spark, tables):
    folder = f"{data_dir()}/{tables}"
    ok = accepted_ids(spark, folder, ["vegas_lines"])
    want = []
    for pid, table, run_date, text in stored_payloads(folder):
        if pid not in ok:
            continue
        objects = re.findall(r"\{(?:[^{}]|\{[^{}]*\})*\}", text)
        records = []
        for o in objects:
            try:
                r = json.loads(o)
            except ValueError:
                continue
            if isinstance(r, dict) and "team" in r:
                records.append(r)
        for n, r in enumerate(records, start=1):
            opp = r.get("opponent")
            oppo = None if opp is None else (opp.split(" ", 1)[1] if " " in opp else opp)
            line = r.get("line", r.get("line:"))
            change = (r.get("projectedchange") or {}).get("value")
            want.append(
                (pid, n, r.get("team"), oppo, number(line), number(r.get("moneyline"), int), number(r.get("overunder")),
                 number(r.get("projected")), number(change), run_date)
            )
    got = bl.betting_lines(classify_payloads(Catalog(spark, folder).table("payloads"))).drop("run_date")
    assert spark_rows(got) == python_rows(want)


def parse_block(block):
    """One forecast block by the format rules, or None when a required marker is missing."""
    at = block.find(" at ")
    sep = block.find("\x96", at + 4) if at >= 0 else -1
    dash = block.find("-", sep + 1) if sep >= 0 else -1
    if at < 0 or sep < 0 or dash < 0:
        return None
    team = block[at + 4 : sep].strip()
    local = block[sep + 1 : dash].strip()
    rest = block[dash + 1 :]
    roof = 0 <= rest.find("may neutralize some weather") < 500
    dome = 0 <= rest.find("weather details are not relevant") < 500
    m = re.fullmatch(r"([0-9]+):([0-9]+)(?: (.*))?", local)
    game_time = None
    if m:
        hour, minute, zone = int(m.group(1)), int(m.group(2)), m.group(3) or ""
        value = hour + (0 if hour == 12 else 12) + {"CDT": 1, "MDT": 2, "PDT": 3}.get(zone, 0)
        game_time = (Decimal(value) + Decimal(minute) / 100).quantize(Decimal("0.01"))
        if game_time >= 100:
            game_time = None

    def cells(label, suffix=None):
        cell = f"<td>{label}:</td>"
        i = block.find(cell)
        if i < 0:
            return None
        found = re.findall(r"<td[^>]*>(.*?)</td>", block[i + len(cell) :], flags=re.S)[:9]
        if len(found) < 9:
            return None
        out = [c.strip() for c in found]
        if suffix:
            out = [c[: -len(suffix)].strip() if c.endswith(suffix) else c for c in out]
        return out

    rows = {"Time": cells("Time"), "Temp": cells("Temp", "&deg;"), "Humidity": cells("Humidity", "%"),
            "Feels like": cells("Feels like", "&deg;"), "Condition": cells("Condition"), "Precip%": cells("Precip%", "%")}
    wind = re.search(r"Wind: <br>(.*?)<br></td>", block, flags=re.S)
    code = re.search(r"/weather/wind/.*?/(.*?)\.gif", block, flags=re.S)
    if not dome and (wind is None or code is None or any(v is None for v in rows.values())):
        return None
    values = {"temp": None, "humidity": None, "feels_like": None, "w_condition": None, "precip_perc": None, "w_speed": None, "w_dir": None}
    if not dome:
        start = re.match(r"\s*([0-9]+):", local)
        hours = [int(h.group(1)) if (h := re.match(r"\s*([0-9]+)", c)) else None for c in rows["Time"]]
        slot = hours.index(int(start.group(1))) if start and int(start.group(1)) in hours else 0
        values.update(
            temp=number(rows["Temp"][slot]), humidity=number(rows["Humidity"][slot]), feels_like=number(rows["Feels like"][slot]),
            w_condition=rows["Condition"][slot], precip_perc=number(rows["Precip%"][slot]),
        )
        speed = re.match(r"[^ ]* (.*?) mph", wind.group(1), flags=re.S)
        values["w_speed"] = int(speed.group(1)) if speed and re.fullmatch(r"\s*[+-]?\d+\s*", speed.group(1)) else None
        short = code.group(1)[1:] if len(code.group(1)) == 3 else code.group(1)
        values["w_dir"] = {"s": "Out to CF", "se": "Out to LF", "sw": "Out to RF", "n": "In from CF", "ne": "In from RF",
                           "nw": "In from LF", "w": "L to R", "e": "R to L"}.get(short)
    else:
        values.update(temp=80.0, humidity=50.0, feels_like=80.0, w_condition="Dome", precip_perc=0.0, w_speed=0, w_dir="N/A")
    if roof or team == "San Francisco Giants":
        values.update(precip_perc=0.0, w_speed=0, w_dir="N/A", w_condition="Roof")
    return team, game_time, values


@pytest.mark.parametrize("tables", SETS)
def test_forecast_pages(spark, tables):
    folder = f"{data_dir()}/{tables}"
    ok = accepted_ids(spark, folder, ["weather_today"])
    want = []
    for pid, table, run_date, text in stored_payloads(folder):
        if pid not in ok:
            continue
        for n, block in enumerate(text.split('target="_blank" class="weather">')[1:], start=1):
            parsed = parse_block(block)
            if parsed is None:
                continue
            team, game_time, v = parsed
            want.append((pid, n, team, run_date, game_time, None, v["temp"], v["humidity"], v["feels_like"],
                         v["w_condition"], v["precip_perc"], v["w_speed"], v["w_dir"]))
    got = wp.weather_rows(classify_payloads(Catalog(spark, folder).table("payloads"))).select(*wp.WEATHER_OUTPUT)
    assert spark_rows(got) == python_rows(want)
    assert want, "no forecast rows at all"


def test_run_dates_are_dates():
    assert isinstance(stored_payloads(f"{data_dir()}/sf0.001")[0][2], datetime.date)
