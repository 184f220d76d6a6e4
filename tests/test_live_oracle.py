"""Message, response and index jobs against their reference SQL on the landed tables."""

import pytest

from windlytics.plans import live, live_sql
from tests.compare import assert_same, duck

STREAM_CASES = [
    (live.live_observation_ingest, live_sql.LIVE_OBSERVATION_INGEST_SQL),
    (live.live_stoke_scores, live_sql.LIVE_STOKE_SCORES_SQL),
    (live.stoke_alerts, live_sql.STOKE_ALERTS_SQL),
    (live.event_time_stoke, live_sql.EVENT_TIME_STOKE_SQL),
    (live.latest_score_upsert, live_sql.LATEST_SCORE_UPSERT_SQL),
    (live.sliding_wind_sum_by_location, live_sql.SLIDING_WIND_SUM_SQL),
    (live.sliding_wind_sum_global, live_sql.SLIDING_WIND_SUM_GLOBAL_SQL),
    (live.live_daily_summary, live_sql.LIVE_DAILY_SUMMARY_SQL),
    (live.latest_station_scores, live_sql.LATEST_STATION_SCORES_SQL),
]


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_jobs_match_reference_sql(spark, medium_tables, job, sql):
    assert_same(job(spark, medium_tables), duck(medium_tables), sql)


@pytest.mark.parametrize("job,sql", STREAM_CASES, ids=[c[0].__name__ for c in STREAM_CASES])
def test_stream_jobs_match_reference_sql_on_odd_rows(spark, odd_tables, job, sql):
    assert_same(job(spark, odd_tables), duck(odd_tables), sql)
