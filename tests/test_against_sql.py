"""Every job with reference SQL returns the same multiset of rows as DuckDB."""

import pytest

from dugout import jobs
from dugout.plans.sql import ORACLE_QUERIES
from tests.compare import assert_same, duck
from tests.conftest import data_dir

JOBS = {
    "filter_hitters": jobs.filter_hitters,
    "link_batter_ids": jobs.link_batter_ids,
    "link_pitcher_ids": jobs.link_pitcher_ids,
    "link_venue": jobs.link_venue,
    "join_season_stats": jobs.join_season_stats,
    "join_home_away_split": jobs.join_home_away_split,
    "join_batter_hand_split": jobs.join_batter_hand_split,
    "join_batted_ball_stats": jobs.join_batted_ball_stats,
    "join_park_factors": jobs.join_park_factors,
    "join_pitcher_hand_split": jobs.join_pitcher_hand_split,
    "join_forecast": jobs.join_forecast,
    "override_current_weather": jobs.override_current_weather_job,
    "attach_labels": jobs.attach_labels,
    "attach_stored_labels": jobs.attach_stored_labels,
    "impute_targets": jobs.impute_targets,
    "todays_hitters_season_stats": jobs.todays_hitters_season_stats,
    "resolve_venue": jobs.resolve_venue_job,
    "resolve_batting_side": jobs.resolve_batting_side_job,
    "clean_numeric": jobs.clean_numeric_job,
    "encode_wind_effect": jobs.encode_wind_effect_job,
    "split_by_run_date": jobs.split_by_run_date,
    "normalize_dates": jobs.normalize_dates,
    "distinct_rows": jobs.distinct_rows,
    "stack_splits": jobs.stack_splits_job,
    "namespace_columns": jobs.namespace_columns_job,
    "bind_columns": jobs.bind_columns_job,
    "normalize_key": jobs.normalize_key_job,
    "invert_name": jobs.invert_name_job,
    "sort_report": jobs.sort_report,
    "find_unlinked": jobs.find_unlinked,
    "reconcile_by_name": jobs.reconcile_by_name,
    "coalesce_ids": jobs.coalesce_ids,
    "missing_links": jobs.missing_links,
    "catalog_scan": jobs.catalog_scan,
    "dated_read": jobs.dated_read,
    "flatten_counts": jobs.flatten_counts,
    "vegas_lines_features": jobs.vegas_lines_features,
    "batter_form": jobs.batter_form,
    "propose_links": jobs.propose_links,
    "csv_catalog": jobs.csv_catalog,
    "lost_games_report": jobs.lost_games_report,
}


def test_every_sql_query_has_a_job():
    assert set(ORACLE_QUERIES) == set(JOBS)


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, name, tables):
    folder = f"{data_dir()}/{tables}"
    assert_same(JOBS[name](spark, folder), duck(folder), ORACLE_QUERIES[name])
