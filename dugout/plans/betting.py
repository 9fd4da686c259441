"""Betting context for hitter games: the club's run line, total and projected runs.

A day's page can be fetched more than once.  For each club and day the records
of the latest-landed payload count (ties broken by payload id).  A club that
plays twice that day has two records there, in the order of its games, so
every game meets its own line and the join never multiplies games.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LINE_COLUMNS = ["line", "moneyline", "over_under", "projected_runs", "projected_runs_change"]


def latest_lines(lines: DataFrame, payloads: DataFrame) -> DataFrame:
    """One betting record per club, day and game, from the latest-landed payload.

    ``lines`` are parsed records (payload_id, record_no, team, today and the
    line columns); ``payloads`` supplies each payload's landing time.
    """
    ranked = lines.join(payloads.select("payload_id", "landed_at"), "payload_id", "left")
    day = Window.partitionBy("team", "today")
    fetch = F.struct("landed_at", "payload_id")
    latest = ranked.withColumn("latest", F.max(fetch).over(day)).where(F.col("latest") == fetch)
    return latest.select("team", "today", F.row_number().over(day.orderBy("record_no")).alias("line_game"), *LINE_COLUMNS)


def with_betting_lines(games: DataFrame, lines: DataFrame, team_link: DataFrame) -> DataFrame:
    """Left-join each game to its club's line for that game, whichever of the club's codes the line uses.

    ``games`` must carry ``team``, ``game_num`` and a parsed ``game_date``.
    """
    return with_club_rows(games, "team", lines, LINE_COLUMNS, team_link, {"game_date": "today", "game_num": "line_game"})


def club_names(team_link: DataFrame) -> DataFrame:
    """Each club code in upper case with its club's name; clubs that changed their code have several."""
    return team_link.groupBy(F.upper("team_guru").alias("code")).agg(F.min("team_weather").alias("club"))


def with_club_rows(games: DataFrame, code: str, rows: DataFrame, values: list[str], team_link: DataFrame, on: dict[str, str]) -> DataFrame:
    """Left-join ``values`` of a table kept by club code, whichever of the club's codes it uses.

    ``code`` is the games' column of club codes, ``rows`` has its own in
    ``team``, and ``on`` maps the games' other key columns to those of
    ``rows``.  Case makes no difference, copies of a row count once, and a row
    under the game's own code goes before one under another code of the club.
    """
    clubs, keys = club_names(team_link), [F.col(k).alias(f"__{k}") for k in on.values()]
    found = rows.select(F.upper("team").alias("__code"), *keys, F.struct(*values).alias("__row"))
    names = [f"__{k}" for k in on.values()]
    own = found.groupBy("__code", *names).agg(F.max("__row").alias("__own"))
    other = own.join(clubs, F.col("__code") == F.col("code")).where(F.col("club").isNotNull())
    other = other.groupBy(F.col("club").alias("__club"), *names).agg(F.min_by("__own", "__code").alias("__other"))
    games = games.join(clubs, F.upper(code) == F.col("code"), "left").drop("code")
    for table, left, right in ((own, F.upper(code), "__code"), (other, F.col("club"), "__club")):
        same = left == F.col(right)
        for game_key, row_key in on.items():
            same = same & (F.col(game_key) == F.col(f"__{row_key}"))
        games = games.join(table, same, "left").drop(right, *names)
    row = F.coalesce("__own", "__other")
    return games.withColumns({v: row[v] for v in values}).drop("__own", "__other", "club")


def with_stored_lines(games: DataFrame, vegas_lines: DataFrame, team_link: DataFrame) -> DataFrame:
    """Add run line, total and projected runs of the player's club for that very game as ``*_vl``.

    ``games`` must carry ``team``, ``game_num`` and a parsed ``game_date``.
    """
    names = ["line", "over_under", "projected_runs"]
    lines = vegas_lines.withColumnsRenamed({n: f"{n}_vl" for n in names})
    on = {"game_date": "today", "game_num": "game_num"}
    return with_club_rows(games, "team", lines, [f"{n}_vl" for n in names], team_link, on)
