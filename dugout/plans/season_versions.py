"""Season statistics as they stood: every landed export is a version of the table.

A season export lists each player's totals up to the day it was fetched.  Kept
by run date, the exports show what was known before a game, when a statistic
changed, and whether a new export looks like the earlier ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.text import clean_numeric_sql, quote
from dugout.operators.as_of import latest_before
from dugout.plans.flatten import GAME_COLUMNS, hitter_games, with_game_date
from dugout.plans.form import first_text_ids
from dugout.schemas import SEASON_FEATURES, TABLE_SCHEMAS
from dugout.sources.payloads import classify_payloads, in_landing_order
from dugout.sources.stat_export import export_table

# What a season export says besides statistics.
PLAYER_COLUMNS = ("name", "team", "fg_id")

# Accuracy of the stored profiles: quantiles are off by less than 0.3 % of the ranks, counts of values by about 2 %.
QUANTILE_SKETCH_SIZE = 1000
COUNT_SKETCH_SIZE = 12
LOW, HIGH = 0.05, 0.95


def season_lines(payloads: DataFrame, table: str = "fg_batters") -> DataFrame:
    """One line per run date and player of a season table's exports, with the table's columns and ``run_date``.

    Of several lines the one that landed last counts, then the greatest payload
    id, then the last in the payload.
    """
    exports = in_landing_order(payloads.where(F.col("source_table") == table))
    rows = export_table(classify_payloads(exports), table)
    line = F.max_by(F.struct(*[f.name for f in TABLE_SCHEMAS[table].fields]), F.struct("payload_id", "row_num"))
    return rows.groupBy("run_date", F.col("fg_id").alias("__id")).agg(line.alias("line")).select("run_date", "line.*")


def season_stats_before_game(dfs: DataFrame, player_link: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row per hitter game with the batter's season statistics in the latest export before its date.

    ``version_date`` is that export's run date, however late it landed.  It and
    the statistics (``*_b``) are null where no earlier export lists the batter.
    """
    games = with_game_date(hitter_games(dfs).select(*GAME_COLUMNS, "mlb_id").dropDuplicates(GAME_COLUMNS))
    games = games.join(first_text_ids(player_link), "mlb_id", "left")
    lines = season_lines(payloads).select("fg_id", F.col("run_date").alias("version_date"), *[F.col(c).alias(f"{c}_b") for c in SEASON_FEATURES])
    # Parsed once for the lookup of days and for the statistics.
    lines = lines.where("fg_id IS NOT NULL").checkpoint()
    days = latest_before(games, lines, "fg_id", "game_date", "version_date")
    stood = days.join(lines, ["fg_id", "version_date"])
    found = games.join(stood, ["fg_id", "game_date"], "left")
    return found.select(*GAME_COLUMNS, "fg_id", "version_date", *[f"{c}_b" for c in SEASON_FEATURES])


def statistic_names(table: str = "fg_batters") -> list[str]:
    return [f.name for f in TABLE_SCHEMAS[table].fields if f.name not in PLAYER_COLUMNS]


def numeric_lines(payloads: DataFrame, table: str = "fg_batters") -> DataFrame:
    """``fg_id, run_date`` and the line's statistics as one array of numbers, in the order of :func:`statistic_names`."""
    types = {f.name: f.dataType for f in TABLE_SCHEMAS[table].fields}
    number = lambda c: clean_numeric_sql(quote(c)) if isinstance(types[c], T.StringType) else f"CAST({quote(c)} AS DOUBLE)"
    numbers = ", ".join(map(number, statistic_names(table)))
    return season_lines(payloads, table).where("fg_id IS NOT NULL").selectExpr("fg_id", "run_date", f"array({numbers}) AS numbers")


def each_statistic(position: str = "at"):
    """The statistic's name for a position in the array of numbers."""
    return F.element_at(F.array(*map(F.lit, statistic_names())), F.col(position) + 1)


def season_stats_history(payloads: DataFrame) -> DataFrame:
    """One row per batter, statistic and longest stretch of successive lines with one value.

    ``valid_to`` is the run date of the batter's first line after the stretch.
    Only the lines where a statistic changes are spread out into a row for it.
    """
    by_batter = Window.partitionBy("fg_id")
    in_order = by_batter.orderBy("run_date")
    lines = numeric_lines(payloads).select(
        "*",
        F.row_number().over(in_order).alias("nth"),
        F.lag("numbers").over(in_order).alias("before"),
        F.count(F.lit(1)).over(by_batter).alias("lines"),
    )
    starts = lines.select("fg_id", "run_date", "nth", "lines", "before", F.posexplode("numbers").alias("at", "value"))
    starts = starts.where(F.col("before").isNull() | ~F.col("value").eqNullSafe(F.col("before")[F.col("at")]))
    of_statistic = Window.partitionBy("fg_id", "at").orderBy("nth")
    following = F.lead("nth").over(of_statistic)
    return starts.select(
        "fg_id",
        each_statistic().alias("statistic"),
        F.col("run_date").alias("valid_from"),
        F.lead("run_date").over(of_statistic).alias("valid_to"),
        (F.coalesce(following, F.col("lines") + 1) - F.col("nth")).cast("long").alias("versions"),
        "value",
    )


def profile_versions(payloads: DataFrame) -> DataFrame:
    """One profile per run date and statistic: count, sum, and sketches of the quantiles and of the distinct values.

    Profiles of several versions can be merged without their lines.
    """
    values = numeric_lines(payloads).select("run_date", F.posexplode("numbers").alias("at", "value"))
    return values.groupBy("run_date", "at").agg(
        F.count("value").alias("filled"),
        F.sum("value").alias("total"),
        # Adding zero turns minus zero into zero.
        F.hll_sketch_agg((F.col("value") + 0.0).cast("string"), COUNT_SKETCH_SIZE).alias("distinct"),
        F.kll_sketch_agg_double("value", QUANTILE_SKETCH_SIZE).alias("quantiles"),
    )


def compare_profiles(profiles: DataFrame) -> DataFrame:
    """Each version's profile beside the range that all earlier versions' values mostly lie in."""
    filled = F.when(F.col("filled") > 0, F.col("quantiles"))
    earlier = Window.partitionBy("at").orderBy("run_date").rowsBetween(Window.unboundedPreceding, -1)
    beside = profiles.withColumn("quantiles", filled).select(
        "*", F.kll_merge_agg_double("quantiles").over(earlier).alias("before"), F.sum("filled").over(earlier).alias("seen")
    )
    quantile = lambda sketch, rank: F.kll_sketch_get_quantile_double(sketch, F.lit(rank))
    known = lambda rank: F.when(F.col("seen") > 0, quantile("before", rank))
    return beside.select(
        "run_date",
        each_statistic().alias("statistic"),
        "filled",
        F.try_divide("total", "filled").alias("mean"),
        F.hll_sketch_estimate("distinct").alias("distinct_values"),
        F.when(F.col("filled") > 0, quantile("quantiles", 0.5)).alias("median"),
        known(LOW).alias("low_before"),
        known(HIGH).alias("high_before"),
    ).withColumn("shifted", (F.col("median") < F.col("low_before")) | (F.col("median") > F.col("high_before")))
