"""Game-time forecast pages: one block of HTML per game.

The page is split into blocks at the block marker and each block is read
with native regular expressions: home club and local start time from the
heading, the hourly table's labelled rows, the wind summary and the wind
icon.  Domes get standard indoor weather and roofed parks neutral rain and
wind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions import forecast as fc
from dugout.sources.payloads import accepted

# Labelled rows whose cells the forecast at the start hour is read from.
USED_ROWS = {
    "Temp": "temp",
    "Humidity": "humidity",
    "Feels like": "feels_like",
    "Condition": "w_condition",
    "Precip%": "precip_perc",
}


def split_blocks(text) -> Column:
    """Blocks of a page: from one block marker to the next or the end (preamble dropped)."""
    text = F.col(text) if isinstance(text, str) else text
    parts = F.split(text, r"\Q" + fc.BLOCK_MARKER + r"\E", -1)
    return F.slice(parts, 2, F.greatest(F.size(parts) - 1, F.lit(0)))


def block_is_complete(block: Column) -> Column:
    """A block has its heading markers and, unless it is a dome, its wind and hourly markers."""
    heading = fc.team_of_block(block).isNotNull() & fc.local_time_of_block(block).isNotNull()
    dome = fc.phrase_near_start(block, fc.DOME_PHRASE)
    outdoor = fc.wind_summary(block).isNotNull() & fc.compass_code(block).isNotNull()
    for label in ["Time", *USED_ROWS]:
        outdoor = outdoor & fc.row_cells(block, label).isNotNull()
    return heading & (dome | outdoor)


def page_blocks(payloads: DataFrame) -> DataFrame:
    """One row per block of every forecast page: payload_id, run_date, block_no, block."""
    pages = payloads.where(F.col("source_table") == "weather_today")
    return pages.select(
        "payload_id", "run_date", F.posexplode(split_blocks("text")).alias("pos", "block")
    ).select("payload_id", "run_date", (F.col("pos") + 1).cast(T.IntegerType()).alias("block_no"), "block")


def block_facts(blocks: DataFrame) -> DataFrame:
    """Everything read from a block before defaults: heading, flags, cells and wind."""
    b = F.col("block")
    local = fc.local_time_of_block(b)
    cells = {label: fc.row_cells(b, label) for label in ["Time", *USED_ROWS, "Wind"]}
    hours = F.transform(cells["Time"], lambda x: F.regexp_extract(x, r"^\s*([0-9]+)", 1).try_cast(T.IntegerType()))
    slot = F.greatest(F.coalesce(F.array_position(hours, fc.start_hour(local)), F.lit(0)), F.lit(1)).cast(
        T.IntegerType()
    )
    return blocks.select(
        "payload_id",
        "run_date",
        "block_no",
        fc.team_of_block(b).alias("team"),
        local.alias("local_time"),
        fc.start_hour(local).alias("start_hour"),
        fc.phrase_near_start(b, fc.ROOF_PHRASE).alias("has_roof"),
        fc.phrase_near_start(b, fc.DOME_PHRASE).alias("is_dome"),
        fc.eastern_game_time(local).alias("game_time"),
        *[cells[label].alias("cells_" + label.replace(" ", "_").replace("%", "")) for label in cells],
        F.when(cells["Time"].isNotNull(), slot).alias("slot"),
        fc.wind_summary(b).alias("wind_summary"),
        fc.compass_code(b).alias("code"),
        block_is_complete(b).alias("complete"),
    )


def _cell(label: str) -> Column:
    return F.try_element_at(F.col("cells_" + label.replace(" ", "_").replace("%", "")), F.col("slot"))


def forecast_rows(facts: DataFrame) -> DataFrame:
    """One forecast row per complete block, with dome and roof defaults applied."""
    dome, roof = F.col("is_dome"), F.col("has_roof") | F.col("team").isin(fc.ALWAYS_ROOFED)
    parsed = {
        "temp": _cell("Temp").try_cast(T.DoubleType()),
        "humidity": _cell("Humidity").try_cast(T.DoubleType()),
        "feels_like": _cell("Feels like").try_cast(T.DoubleType()),
        "w_condition": _cell("Condition"),
        "precip_perc": _cell("Precip%").try_cast(T.DoubleType()),
        "w_speed": fc.parse_wind_speed(F.col("wind_summary")),
        "w_dir": fc.compass_to_field(F.col("code")),
    }
    types = {f.name: f.dataType for f in _FORECAST_TYPES}
    values = {}
    for name, value in parsed.items():
        v = F.when(dome, F.lit(fc.DOME_WEATHER[name])).otherwise(value)
        if name in fc.ROOF_WEATHER:
            v = F.when(roof, F.lit(fc.ROOF_WEATHER[name])).otherwise(v)
        values[name] = v.cast(types[name]).alias(name)
    return facts.where("complete").select(
        "payload_id",
        "block_no",
        "team",
        F.col("run_date").alias("today"),
        "game_time",
        F.lit(None).cast(T.DoubleType()).alias("adi"),
        *[values[c] for c in ["temp", "humidity", "feels_like", "w_condition", "precip_perc", "w_speed", "w_dir"]],
        "has_roof",
        "is_dome",
        "run_date",
    )


_FORECAST_TYPES = [
    T.StructField("temp", T.DoubleType()),
    T.StructField("humidity", T.DoubleType()),
    T.StructField("feels_like", T.DoubleType()),
    T.StructField("w_condition", T.StringType()),
    T.StructField("precip_perc", T.DoubleType()),
    T.StructField("w_speed", T.IntegerType()),
    T.StructField("w_dir", T.StringType()),
]

WEATHER_OUTPUT = [
    "payload_id", "block_no", "team", "today", "game_time", "adi", "temp", "humidity",
    "feels_like", "w_condition", "precip_perc", "w_speed", "w_dir",
]


def weather_rows(classified: DataFrame) -> DataFrame:
    """Forecast rows of every parseable forecast page."""
    return forecast_rows(block_facts(page_blocks(accepted(classified, "weather_today"))))
