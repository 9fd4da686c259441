"""Column expressions for game-time forecasts and wind.

A forecast page is split into one text block per game (see
:mod:`dugout.sources.weather_page`); these functions read the parts of a
block with regular expressions and array functions, all evaluated natively.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Wind directions that count as blowing out to the outfield and in from it.
WIND_OUT = ["Out to RF", "Out to CF", "Out to LF"]
WIND_IN = ["In from LF", "In from RF", "In from CF"]

# Compass code of the wind icon (after dropping the first of three letters)
# to the direction relative to the field.
COMPASS_TO_FIELD = {
    "s": "Out to CF",
    "se": "Out to LF",
    "sw": "Out to RF",
    "n": "In from CF",
    "ne": "In from RF",
    "nw": "In from LF",
    "w": "L to R",
    "e": "R to L",
}

# Standard indoor weather given to a fixed dome.
DOME_WEATHER = {
    "temp": 80.0,
    "humidity": 50.0,
    "feels_like": 80.0,
    "w_condition": "Dome",
    "precip_perc": 0.0,
    "w_speed": 0,
    "w_dir": "N/A",
}

# Values forced for a park whose roof may close; temperatures stay.
ROOF_WEATHER = {"precip_perc": 0.0, "w_speed": 0, "w_dir": "N/A", "w_condition": "Roof"}

# Clubs treated as roofed whatever the page says.
ALWAYS_ROOFED = ["San Francisco Giants"]

# Markers of a forecast page.
BLOCK_MARKER = 'target="_blank" class="weather">'
ROOF_PHRASE = "may neutralize some weather"
DOME_PHRASE = "weather details are not relevant"
ROOF_LOOKAHEAD = 500

# Labelled rows of the hourly table, and the suffix trimmed from their cells.
FORECAST_ROWS = {
    "Time": None,
    "Temp": "&deg;",
    "Humidity": "%",
    "Feels like": "&deg;",
    "Condition": None,
    "Precip%": "%",
    "Wind": None,
}

# Daylight-saving zones and the hours that bring them to eastern time.
ZONE_SHIFT = {"CDT": 1, "MDT": 2, "PDT": 3}

SEP = "\u0096"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def encode_wind_effect(c) -> Column:
    """1.0 for wind blowing out, -1.0 for wind blowing in, 0.0 for anything else or NULL."""
    c = _col(c)
    return (
        F.when(c.isin(WIND_OUT), F.lit(1.0))
        .when(c.isin(WIND_IN), F.lit(-1.0))
        .otherwise(F.lit(0.0))
    )


def compass_to_field(code) -> Column:
    """Map a wind-icon compass code to the field direction; a three-letter code drops its first letter."""
    code = _col(code)
    short = F.when(F.length(code) == 3, F.substring(code, 2, 2)).otherwise(code)
    mapping = F.create_map(*[F.lit(x) for kv in COMPASS_TO_FIELD.items() for x in kv])
    return F.try_element_at(mapping, short)


def team_of_block(block) -> Column:
    """Home club: the text between the first ' at ' and U+0096, trimmed."""
    return F.trim(_extract(block, r"(?s) at (.*?)" + SEP))


def local_time_of_block(block) -> Column:
    """Local start time: the text after U+0096 up to the next '-', trimmed."""
    return F.trim(_extract(block, r"(?s)" + SEP + r"(.*?)-"))


def _extract(c, pattern: str, group: int = 1) -> Column:
    """regexp_extract that gives NULL, not '', when the pattern does not match."""
    c = _col(c)
    return F.when(c.rlike(pattern), F.regexp_extract(c, pattern, group))


def phrase_near_start(block, phrase: str, lookahead: int = ROOF_LOOKAHEAD) -> Column:
    """True when ``phrase`` begins 0 to lookahead-1 characters after the start point.

    The start point is just after the first '-' that follows U+0096.  The
    search stays inside the block.
    """
    block = _col(block)
    sep = F.instr(block, SEP)
    after_sep = F.substring(block, sep + 1, F.greatest(F.length(block) - sep, F.lit(0)))
    dash = F.instr(after_sep, "-")
    rest = F.substring(after_sep, dash + 1, F.greatest(F.length(after_sep) - dash, F.lit(0)))
    offset = F.instr(rest, phrase) - 1
    found = (sep > 0) & (dash > 0) & (offset >= 0) & (offset < lookahead)
    return F.coalesce(found, F.lit(False))


def wind_summary(block) -> Column:
    """Text after 'Wind: <br>' up to the next '<br></td>'."""
    return _extract(block, r"(?s)Wind: <br>(.*?)<br></td>")


def parse_wind_speed(summary) -> Column:
    """Integer between the summary's first space and ' mph' ('SSW 12 mph' gives 12)."""
    digits = _extract(summary, r"(?s)^[^ ]* (.*?) mph")
    return digits.try_cast(T.IntegerType())


def compass_code(block) -> Column:
    """Wind-icon code: after '/weather/wind/', past the next '/', up to '.gif'."""
    return _extract(block, r"(?s)/weather/wind/.*?/(.*?)\.gif")


def eastern_game_time(local_time) -> Column:
    """'H:MM ZONE' as the eastern H.MM number, as a decimal(4,2).

    H + MM/100, plus 12 unless H is 12 (every game is taken as PM), plus one
    hour for CDT, two for MDT and three for PDT; other zones add nothing.
    """
    t = _col(local_time)
    pattern = r"^([0-9]+):([0-9]+)(?: (.*))?$"
    hour = _extract(t, pattern, 1).try_cast(T.IntegerType())
    minute = _extract(t, pattern, 2).try_cast(T.IntegerType())
    zone = F.regexp_extract(t, pattern, 3)
    shift = F.lit(0)
    for z, h in ZONE_SHIFT.items():
        shift = F.when(zone == z, F.lit(h)).otherwise(shift)
    pm = F.when(hour != 12, F.lit(12)).otherwise(F.lit(0))
    hours = (hour + pm + shift).try_cast(T.DecimalType(4, 2))
    value = hours + (minute.try_cast(T.DecimalType(6, 2)) / F.lit(100)).try_cast(T.DecimalType(4, 2))
    return value.try_cast(T.DecimalType(4, 2))


def start_hour(local_time) -> Column:
    """The integer before ':' in the local start time."""
    return _extract(local_time, r"^\s*([0-9]+):").try_cast(T.IntegerType())


def row_cells(block, label: str) -> Column:
    """Nine cells after the first cell whose whole content is ``label:``.

    Cells are the inner texts of the next nine ``<td>`` cells, trimmed, with
    the row's unit suffix removed.  NULL when the label is absent or fewer than
    nine cells follow it.
    """
    block = _col(block)
    label_cell = "<td>" + label + ":</td>"
    start = F.instr(block, label_cell)
    tail = F.substring(
        block, start + len(label_cell), F.greatest(F.length(block) - start, F.lit(0))
    )
    cells = F.slice(F.regexp_extract_all(tail, F.lit(r"(?s)<td[^>]*>(.*?)</td>"), 1), 1, 9)
    cells = F.transform(cells, lambda x: F.trim(x))
    suffix = FORECAST_ROWS.get(label)
    if suffix:
        cells = F.transform(
            cells,
            lambda x: F.trim(
                F.when(
                    F.endswith(x, F.lit(suffix)),
                    F.substring(x, F.lit(1), F.length(x) - len(suffix)),
                ).otherwise(x)
            ),
        )
    return F.when((start > 0) & (F.size(cells) == 9), cells)
