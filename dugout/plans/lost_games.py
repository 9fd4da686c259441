"""Why past hitter games never reach the training table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dugout.functions.games import on_run_date
from dugout.functions.text import parse_iso_date
from dugout.plans.flatten import GAME_COLUMNS, hitter_games, with_batting_side, with_game_date, with_venue
from dugout.plans.form import first_text_ids

LOST_GAMES_SQL = """
WITH games AS (
    SELECT guru_id, game_date, game_num, any_value(team) AS team, any_value(mlb_id) AS mlb_id,
           any_value(CASE WHEN h_a = 'h' THEN team ELSE oppt END) AS host,
           any_value(CASE WHEN hand = 'B' AND oppt_pitch_hand = 'L' THEN 'R'
                          WHEN hand = 'B' AND oppt_pitch_hand = 'R' THEN 'L' ELSE hand END) AS side
    FROM dfs WHERE p_h = 'H' AND game_date <> '20260927' GROUP BY ALL
), ids AS (SELECT mlb_id, min(fg_id) AS fg_id FROM player_link GROUP BY mlb_id),
found AS (
    SELECT g.*, strptime(g.game_date, '%Y%m%d')::DATE AS day,
           (SELECT any_value(team_park) FROM team_link t WHERE t.team_guru = g.host) AS park, ids.fg_id
    FROM games g LEFT JOIN ids ON ids.mlb_id = g.mlb_id
), judged AS (
    SELECT date_trunc('month', day)::DATE AS month, team, CASE
        WHEN park IS NULL THEN 'no park'
        WHEN NOT EXISTS (SELECT 1 FROM park_factor p WHERE p.team = park AND p.side[1] = found.side) THEN 'no factors'
        WHEN fg_id IS NULL THEN 'no player id'
        WHEN NOT EXISTS (SELECT 1 FROM fg_batters_daily d WHERE d.fg_id = found.fg_id AND d.game_date = day::VARCHAR) THEN 'no box score'
        ELSE 'kept' END AS outcome
    FROM found
)
SELECT month, team, outcome, count(*) AS games, count(*) / sum(count(*)) OVER (PARTITION BY month, team) AS share
FROM judged GROUP BY month, team, outcome
"""


def lost_games_report(
    dfs: DataFrame, player_link: DataFrame, team_link: DataFrame, park_factor: DataFrame, fg_batters_daily: DataFrame, run_date
) -> DataFrame:
    """Past hitter games by month, club and outcome: ``month, team, outcome, games, share``.

    The outcome is the first step that loses the game: the park, its factors for
    the batter's side, the player's text id, the box score; or 'kept'.
    """
    games = hitter_games(dfs).dropDuplicates(GAME_COLUMNS)
    games = with_game_date(with_batting_side(with_venue(games, team_link.dropDuplicates(["team_guru"]))))
    games = games.where(~on_run_date("game_date", run_date)).join(first_text_ids(player_link), "mlb_id", "left")
    factors = park_factor.select(F.col("team").alias("team_park"), F.substring("side", 1, 1).alias("bat_hand")).dropna().distinct()
    scores = fg_batters_daily.select("fg_id", parse_iso_date("game_date").alias("game_date")).dropna().distinct()
    games = games.join(factors.withColumn("has_factors", F.lit(True)), ["team_park", "bat_hand"], "left")
    games = games.join(scores.withColumn("has_score", F.lit(True)), ["fg_id", "game_date"], "left")
    outcome = (
        F.when(F.col("team_park").isNull(), "no park")
        .when(F.col("has_factors").isNull(), "no factors")
        .when(F.col("fg_id").isNull(), "no player id")
        .when(F.col("has_score").isNull(), "no box score")
        .otherwise("kept")
    )
    month = F.trunc("game_date", "month").alias("month")
    counts = games.groupBy(month, "team", outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("games"))
    return counts.withColumn("share", F.col("games") / F.sum("games").over(Window.partitionBy("month", "team")))
