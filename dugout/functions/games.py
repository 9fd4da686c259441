"""Column expressions over game-log rows."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def resolve_venue(h_a, team, oppt) -> Column:
    """Code of the hosting club: ``team`` when ``h_a`` is exactly 'h', otherwise ``oppt``.

    A NULL or upper-case ``h_a`` takes the opponent, so this must run before
    the home/away flag is upper-cased.
    """
    return F.when(F.coalesce(_col(h_a) == "h", F.lit(False)), _col(team)).otherwise(_col(oppt))


def resolve_batting_side(hand, oppt_pitch_hand) -> Column:
    """A switch hitter ('B') bats 'R' against a left-hander and 'L' against a right-hander.

    Any other hand, and a switch hitter facing an unknown arm, is unchanged.
    """
    hand, arm = _col(hand), _col(oppt_pitch_hand)
    return (
        F.when((hand == "B") & (arm == "L"), F.lit("R"))
        .when((hand == "B") & (arm == "R"), F.lit("L"))
        .otherwise(hand)
    )


def on_run_date(game_date, run_date) -> Column:
    """True only for games played on the run date (NULL dates are not)."""
    return F.coalesce(_col(game_date) == F.lit(run_date).cast("date"), F.lit(False))


def override_current_weather(game_date, run_date, logged, forecast) -> Column:
    """On the run date take the forecast, even when it is missing; otherwise the logged value."""
    return F.when(on_run_date(game_date, run_date), _col(forecast)).otherwise(_col(logged))
