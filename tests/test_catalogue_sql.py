"""Catalogue jobs against their reference SQL, on the small and the odd tables.

The odd tables hold nulls, repeated rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from shelfwise.plans import catalogue as C
from shelfwise.plans import catalogue_sql as Q
from tests.compare import assert_same_rows, duck

CASES = [
    (C.revenue_estimates, Q.REVENUE_ESTIMATES),
    (C.revenue_estimates_deduped, Q.REVENUE_ESTIMATES_DEDUPED),
    (C.revenue_by_developer, Q.REVENUE_BY_DEVELOPER),
    (C.revenue_by_publisher, Q.REVENUE_BY_PUBLISHER),
    (C.revenue_by_genre, Q.REVENUE_BY_GENRE),
    (C.top_games_by_revenue, Q.TOP_GAMES_BY_REVENUE),
    (C.dev_pub_pairs, Q.DEV_PUB_PAIRS),
    (C.dev_pub_pairs_directed, Q.DEV_PUB_PAIRS_DIRECTED),
    (C.cat_genre_pairs, Q.CAT_GENRE_PAIRS),
    (C.pair_counts_generic, Q.PAIR_COUNTS_GENERIC),
    (C.first_game_details_job, Q.FIRST_GAME_DETAILS),
    (C.dlc_counts, Q.DLC_COUNTS),
    (C.achievement_counts, Q.ACHIEVEMENT_COUNTS),
    (C.max_review_totals, Q.MAX_REVIEW_TOTALS),
    (C.label_frequencies, Q.LABEL_FREQUENCIES),
    (C.top_labels, Q.TOP_LABELS),
    (C.label_app_counts, Q.LABEL_APP_COUNTS),
    (C.multi_hot_genres, Q.MULTI_HOT_GENRES),
    (C.multi_hot_tags, Q.MULTI_HOT_TAGS),
    (C.multi_hot_categories, Q.MULTI_HOT_CATEGORIES),
    (C.one_hot_controller, Q.ONE_HOT_CONTROLLER),
    (C.one_hot_review_score, Q.ONE_HOT_REVIEW_SCORE),
    (C.catalogue_overview, Q.CATALOGUE_OVERVIEW),
    (C.registry_ids, Q.REGISTRY_IDS),
    (C.pending_apps, Q.PENDING_APPS),
    (C.ingest_progress, Q.INGEST_PROGRESS),
    (C.csv_round_trip, Q.CSV_ROUND_TRIP),
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    path = os.path.join(data_dir, request.param)
    if not os.path.isdir(path):
        pytest.skip(f"{path} not present")
    return path


def test_response_daily_health_matches_sql(spark, folder):
    from shelfwise.plans import responses as R
    from shelfwise.plans import responses_sql as RQ
    df = R.response_daily_health(spark, folder)
    assert_same_rows(df, duck(folder), RQ.RESPONSE_DAILY_HEALTH)


@pytest.mark.parametrize("name", ["player_polls", "review_summaries"])
def test_response_parsers_match_sql(spark, folder, name):
    from shelfwise.plans import responses as R
    from shelfwise.plans import responses_sql as RQ
    df = getattr(R, name)(spark, folder)
    assert_same_rows(df, duck(folder), getattr(RQ, name.upper()))
