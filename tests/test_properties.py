"""Properties: visits ignore ping order and repeats; splits ignore partitioning; plans stay JVM-side."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from railtrace.jobs import visits as visit_jobs
from railtrace.operators.visits import stop_visits
from railtrace.plans.training import split_of

SCHEMA = "start_date string, trip_id string, current_stop_sequence string, vehicle_timestamp_str string, producer_timestamp double"

pings = st.lists(
    st.tuples(
        st.sampled_from(["20260302", "20260303", None]),
        st.sampled_from(["R01N1", "R00C0", None]),
        st.sampled_from(["1", "2", " 3", "x", "", None, "7.0", "-1"]),
        st.one_of(st.integers(1_772_000_000, 1_772_100_000).map(str), st.sampled_from(["0", "n/a", "", "1.77e9"]), st.none()),
        st.one_of(st.floats(1.7e9, 1.8e9), st.none()),
    ),
    min_size=1,
    max_size=30,
)


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=pings, data=st.data())
def test_visits_ignore_order_and_repeats(spark, rows, data):
    shuffled = data.draw(st.permutations(rows))
    repeated = shuffled + data.draw(st.lists(st.sampled_from(rows), max_size=10))
    a = stop_visits(spark.createDataFrame(rows, SCHEMA)).collect()
    b = stop_visits(spark.createDataFrame(repeated, SCHEMA).repartition(3)).collect()
    assert sorted(map(repr, a)) == sorted(map(repr, b))


def test_split_does_not_depend_on_partitioning(spark, sf001):
    rows = visit_jobs.eta_frame(spark, sf001).select("start_date", "trip_id", "current_stop_sequence")
    one = rows.coalesce(1).select("*", split_of().alias("s")).collect()
    many = rows.repartition(7).select("*", split_of().alias("s")).collect()
    assert sorted(map(repr, one)) == sorted(map(repr, many))
    share = sum(r.s == "test" for r in one) / len(one)
    assert 0.15 < share < 0.25


@pytest.mark.parametrize("job", ["eta_frame", "stop_visits_plan"])
def test_core_plans_have_no_python_and_no_global_window(spark, sf001, job):
    from railtrace.operators.visits import stop_visits as visits_op
    from railtrace.sources.tables import read_table

    df = (
        visit_jobs.eta_frame(spark, sf001)
        if job == "eta_frame"
        else visits_op(read_table(spark, sf001, "vehicle_positions"))
    )
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert "SinglePartition" not in plan
    schemas = [part.split("]")[0] for part in plan.split("ReadSchema: ")[1:]]
    assert schemas and not any("processing_timestamp" in s for s in schemas)
