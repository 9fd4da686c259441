"""Crosswalk audit: players that the id crosswalk misses or leaves unnamed.

Four player sources are checked against the crosswalk (``player_link``):
the game log and the tracking table by numeric id, the two season tables by
text id.  A source row counts as unlinked when its crosswalk match is
missing or has no fantasy-site name.  The unlinked sets are lined up by
exact name with full outer joins so that one person's gaps share a row, and
the report merges their ids.

Scale.  Each set is made distinct before it is shuffled (a map-side partial
aggregation), so the full joins move distinct ``(name, id)`` pairs, not raw
rows; the game log's placeholder id, which holds a large share of its rows,
collapses to one pair per distinct name.  The crosswalk join is a left join
that Catalyst broadcasts while the crosswalk's measured size allows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dugout.functions.text import invert_name

def unlinked(rows: DataFrame, player_link: DataFrame, key: str) -> DataFrame:
    """Rows whose crosswalk match on ``key`` is missing or has a NULL ``dk_name``.

    A left join: several matches give several rows, each kept when its own
    ``dk_name`` is NULL.  NULL keys never match, so they are always unlinked.
    """
    link = player_link.select(F.col(key).alias("__key"), F.col("dk_name").alias("__dk_name"))
    joined = rows.join(link, rows[key] == link["__key"], "left")
    return joined.where(F.col("__dk_name").isNull()).drop("__key", "__dk_name")


def find_unlinked(
    dfs: DataFrame,
    fg_batters: DataFrame,
    fg_pitchers: DataFrame,
    statcast_batters: DataFrame,
    player_link: DataFrame,
    keep_names_without_comma: bool = False,
) -> DataFrame:
    """Unlinked rows of the four sources as ``(source, name, mlb_id, fg_id)``, repeats kept.

    Tracking names are turned from 'Last, First' into 'First Last';
    ``keep_names_without_comma`` leaves a name with no comma as it is
    instead of applying the positional rule to it.
    """
    null_text = F.lit(None).cast(T.StringType())
    null_id = F.lit(None).cast(T.LongType())
    log = unlinked(dfs.select(F.col("name_first_last").alias("name"), "mlb_id"), player_link, "mlb_id")
    bat = unlinked(fg_batters.select("name", "fg_id"), player_link, "fg_id")
    pit = unlinked(fg_pitchers.select("name", "fg_id"), player_link, "fg_id")
    trk = unlinked(statcast_batters.select("name", "mlb_id"), player_link, "mlb_id")
    return (
        log.select(F.lit("dfs").alias("source"), "name", "mlb_id", null_text.alias("fg_id"))
        .unionByName(bat.select(F.lit("fg_batters").alias("source"), "name", null_id.alias("mlb_id"), "fg_id"))
        .unionByName(pit.select(F.lit("fg_pitchers").alias("source"), "name", null_id.alias("mlb_id"), "fg_id"))
        .unionByName(
            trk.select(
                F.lit("statcast_batters").alias("source"),
                invert_name("name", keep_names_without_comma).alias("name"),
                "mlb_id",
                null_text.alias("fg_id"),
            )
        )
    )


def reconcile_by_name(found: DataFrame) -> DataFrame:
    """Line up the four distinct unlinked sets by exact name.

    One row per combination of rows sharing a name; a set without the name
    contributes NULLs; NULL names never match.
    """

    def part(source: str, id_col: str, alias: str) -> DataFrame:
        return (
            found.where(F.col("source") == source)
            .select("name", F.col(id_col).alias(alias))
            .distinct()
        )

    log = part("dfs", "mlb_id", "mlb_id_dfs")
    bat = part("fg_batters", "fg_id", "fg_id_batters")
    pit = part("fg_pitchers", "fg_id", "fg_id_pitchers")
    trk = part("statcast_batters", "mlb_id", "mlb_id_statcast")
    joined = log.join(bat, "name", "full").join(pit, "name", "full").join(trk, "name", "full")
    return joined.select("name", "mlb_id_dfs", "fg_id_batters", "fg_id_pitchers", "mlb_id_statcast")


def coalesce_ids(reconciled: DataFrame) -> DataFrame:
    """Merge a reconciled row's ids: game-log id over tracking id, batter id over pitcher id."""
    return reconciled.select(
        F.col("name").alias("dk_name"),
        F.coalesce("mlb_id_dfs", "mlb_id_statcast").alias("mlb_id"),
        F.coalesce("fg_id_batters", "fg_id_pitchers").alias("fg_id"),
    )


def missing_links(reconciled: DataFrame) -> DataFrame:
    """The report: reconciled rows, duplicates over name and the four ids dropped, ids merged, by name.

    Duplicates are dropped before the ids merge, so report rows may repeat.
    """
    report = coalesce_ids(reconciled.distinct())
    return report.orderBy(
        F.col("dk_name").asc_nulls_last(), F.col("mlb_id").asc_nulls_last(), F.col("fg_id").asc_nulls_last()
    )


def audit_tables(catalog) -> dict:
    names = ["dfs", "fg_batters", "fg_pitchers", "statcast_batters", "player_link"]
    return {n: catalog.table(n) for n in names}
