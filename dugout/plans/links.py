"""Proposals for the id crosswalk: unlinked players whose names agree apart from spelling."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dugout.session import ship_package

# The game log's id for players it cannot name.
PLACEHOLDER_ID = 999999


def _decomposed(names: pd.Series) -> pd.Series:
    return names.str.normalize("NFD")


def plain_name(name: str) -> Column:
    """A name without what sources spell differently.

    'Last, First' is turned round; case, accents, full stops, extra white
    space and a final jr, sr, ii, iii or iv are dropped.
    """
    c = F.col(name)
    comma = F.instr(c, ",")
    turned = F.when(comma > 0, F.concat(F.substr(c, comma + 1), F.lit(" "), F.substr(c, F.lit(1), comma - 1))).otherwise(c)
    apart = F.pandas_udf(_decomposed, "string")(F.lower(turned))
    bare = F.regexp_replace(apart, r"[\p{M}.]", "")
    spaced = F.regexp_replace(F.regexp_replace(bare, r"(?U)\s+", " "), "^ | $", "")
    return F.regexp_replace(spaced, " (jr|sr|ii|iii|iv)$", "")


def _unlinked_names(sources: list[DataFrame], player_link: DataFrame) -> DataFrame:
    """Distinct ``(id, plain name)`` of the sources' ids that the crosswalk lacks."""
    rows = sources[0].distinct().unionByName(sources[1].distinct()).distinct()
    key = rows.columns[0]
    rows = rows.where(F.col(key).isNotNull()).join(player_link.select(key), key, "left_anti")
    return rows.select(key, plain_name("name").alias("name")).where("name IS NOT NULL").distinct()


def propose_links(
    dfs: DataFrame, statcast_batters: DataFrame, fg_batters: DataFrame, fg_pitchers: DataFrame, player_link: DataFrame
) -> DataFrame:
    """Pairs of a numeric and a text id that the crosswalk lacks and whose names agree.

    ``name`` is the smallest agreeing name, ``fg_choices`` the number of text
    ids proposed for this numeric id, ``mlb_choices`` the other way round: a
    pair with both at 1 has no rival.
    """
    ship_package(dfs.sparkSession)
    log = dfs.select("mlb_id", F.col("name_first_last").alias("name")).where(F.col("mlb_id") != PLACEHOLDER_ID)
    tracked = statcast_batters.select("mlb_id", "name").where(F.col("mlb_id") != PLACEHOLDER_ID)
    numeric = _unlinked_names([log, tracked], player_link)
    text = _unlinked_names([t.select("fg_id", "name") for t in (fg_batters, fg_pitchers)], player_link)
    pairs = numeric.join(text, "name").groupBy("mlb_id", "fg_id").agg(F.min("name").alias("name"))
    rivals = lambda key: F.count(F.lit(1)).over(Window.partitionBy(key))
    return pairs.withColumn("fg_choices", rivals("mlb_id")).withColumn("mlb_choices", rivals("fg_id"))
