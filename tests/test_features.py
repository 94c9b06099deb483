"""Per-visit features against their SQL statements."""

from __future__ import annotations

import pytest

from railtrace.jobs import features as jobs
from railtrace.operators import features
from tests.sqlcheck import assert_same_rows

CASES = [
    (jobs.arrival_delay, features.ARRIVAL_DELAY_SQL),
    (jobs.dwell_time, features.DWELL_TIME_SQL),
    (jobs.previous_dwell, features.PREVIOUS_DWELL_SQL),
    (jobs.distance_to_next, features.DISTANCE_TO_NEXT_SQL),
    (jobs.segment_speed, features.SEGMENT_SPEED_SQL),
    (jobs.standardize_features, features.STANDARDIZE_FEATURES_SQL),
    (jobs.time_of_day, features.TIME_OF_DAY_SQL),
    (jobs.one_hot_features, features.ONE_HOT_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("source", ["sf001", "odd"])
def test_matches_sql(spark, request, source, job, sql):
    tables_dir = request.getfixturevalue(source)
    assert assert_same_rows(job(spark, tables_dir), tables_dir, sql) > 0
