"""Crosswalk entries for the players on the fantasy sites' salary pages, by nearly equal names.

Two names that differ by at most ``n`` edits share a piece: of the ``n + 1`` equal
parts of one, at least one is left whole and stands in the other, shifted by at
most ``n`` characters.  So names meet in a plain join on such pieces, and only
names that share one are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.plans.links import PLACEHOLDER_ID, plain_name
from dugout.session import ship_package

MOST_EDITS = 2


def own_pieces(name: str, edits: int) -> Column:
    """A name cut into ``edits + 1`` parts of nearly equal length, each with the name's length and the part's number."""
    size, parts = F.length(name), edits + 1
    start = lambda i: F.floor(size * i / parts).cast("int")
    cut = lambda i: F.substring(name, start(i) + 1, start(i + 1) - start(i))
    return F.array(*[F.struct(size.alias("size"), F.lit(i).alias("part"), cut(i).alias("piece")) for i in range(parts)])


def possible_pieces(name: str, edits: int) -> Column:
    """What :func:`own_pieces` may give for names within ``edits`` edits of this one."""
    parts = edits + 1
    found = []
    for longer in range(-edits, edits + 1):
        size = F.length(name) + longer
        for i in range(parts):
            start, end = (F.floor(size * k / parts).cast("int") for k in (i, i + 1))
            for shift in range(-edits, edits + 1):
                piece = F.substring(name, start + shift + 1, end - start)
                fits = (size > 0) & (start + shift >= 0) & (end + shift <= F.length(name))
                found.append(F.when(fits, F.struct(size.alias("size"), F.lit(i).alias("part"), piece.alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def nearly_equal_names(left: DataFrame, right: DataFrame, edits: int = MOST_EDITS) -> DataFrame:
    """Pairs of different or equal names within ``edits`` edits: ``left_name, right_name, edits``.

    Both tables have one column of distinct names.
    """
    one = left.toDF("left_name").select("left_name", F.explode(own_pieces("left_name", edits)).alias("key"))
    other = right.toDF("right_name").select("right_name", F.explode(possible_pieces("right_name", edits)).alias("key"))
    # Spark takes the pieces to be as few as the names and would hold all of them in every task.
    met = one.join(other.hint("merge"), "key").select("left_name", "right_name", F.levenshtein("left_name", "right_name", edits).alias("edits"))
    # Most names that share a piece are far apart: only near ones are held to find repeated pairs.
    return met.where("edits >= 0").distinct()


def _plain_names(rows: DataFrame, key: str) -> DataFrame:
    named = rows.select(key, "name").distinct().select(key, plain_name("name").alias("name"))
    return named.where(F.col(key).isNotNull() & (F.length("name") > 0)).distinct()


def link_site_players(salaries: DataFrame, fg_batters: DataFrame, fg_pitchers: DataFrame) -> DataFrame:
    """Each player of the salary pages with the text ids whose names need the fewest edits, two at most.

    ``salaries`` are parsed salary rows.  ``name`` is the player's smallest
    name in plain form, and ``choices`` counts the ids that need equally few edits.
    """
    ship_package(salaries.sparkSession)
    players = _plain_names(salaries.where(F.col("mlb_id") != PLACEHOLDER_ID), "mlb_id").checkpoint()
    known = _plain_names(fg_batters.select("fg_id", "name").unionByName(fg_pitchers.select("fg_id", "name")), "fg_id").checkpoint()
    near = nearly_equal_names(players.select("name").distinct(), known.select("name").distinct())
    pairs = players.join(near, F.col("name") == F.col("left_name")).select("mlb_id", "right_name", "edits")
    pairs = pairs.join(known, F.col("right_name") == F.col("name")).groupBy("mlb_id", "fg_id").agg(F.min("edits").alias("edits"))
    of_player = Window.partitionBy("mlb_id")
    best = pairs.withColumn("fewest", F.min("edits").over(of_player)).where("edits = fewest")
    best = best.withColumn("choices", F.count(F.lit(1)).over(of_player))
    names = players.groupBy("mlb_id").agg(F.min("name").alias("name"))
    return best.join(names, "mlb_id").select("mlb_id", "name", "fg_id", "edits", "choices")
