"""Plan properties: no Python UDFs or cartesian products; filters reach the scans;
results do not depend on how the input is partitioned."""

import datetime as dt
import random
from decimal import Decimal as D

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from rental_close import schemas
from rental_close.operators.current import current_bookings, current_financials
from rental_close.plans import chat, close, feeds, quality, report, summaries, view
from rental_close.sources.tables import Inputs

BATCH_JOBS = [view.monthly_consolidated, view.negative_margin_last_month, close.all_months_rows,
              report.monthly_kpis, report.top_properties, summaries.region_month_summary,
              feeds.gate_inactive, quality.duplicate_fact_keys, quality.orphan_facts,
              chat.answer_questions]


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, root, job):
    plan = _plan(job(spark, root))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                "BroadcastNestedLoopJoin"):
        assert bad not in plan, bad


def test_month_filter_reaches_the_feed_scans(spark, root):
    plan = _plan(close.monthly_close_rows(spark, root, "2025-11"))
    assert plan.count("EqualTo(month,2025-11-01)") >= 2


def test_flagship_filters_reach_the_scans(spark, root):
    plan = _plan(view.negative_margin_last_month(spark, root))
    assert "EqualTo(region,Nordeste)" in plan
    assert "EqualTo(month,2025-11-01)" in plan


def test_results_do_not_depend_on_partitioning(spark, root):
    inputs = Inputs(spark, root)
    feed = inputs.booking_feed
    base = sorted(map(tuple, current_bookings(feed, versions=True).collect()))
    for n in (1, 7, 23):
        shuffled = feed.repartition(n)
        assert sorted(map(tuple, current_bookings(shuffled, versions=True).collect())) == base


def test_current_numbers_are_kept_in_hash_tables(spark, root):
    inputs = Inputs(spark, root)
    for plan in (_plan(current_bookings(inputs.booking_feed)), _plan(current_bookings(inputs.booking_feed, versions=True)),
                 _plan(current_financials(inputs.financial_feed))):
        assert "HashAggregate" in plan and "SortAggregate" not in plan and "ObjectHashAggregate" not in plan


keys = st.sampled_from(["P1", "P2", "p1", " P1", None])
months = st.sampled_from([dt.date(2025, 10, 1), dt.date(2025, 11, 1), None])
instants = st.sampled_from([dt.datetime(2025, 12, d) for d in (1, 2, 3)])
versions = st.lists(st.tuples(st.integers(1, 12), keys, months, st.integers(0, 5),
                              st.one_of(st.none(), st.integers(0, 31)), instants),
                    min_size=0, max_size=25)


def _brute_force(rows):
    by_id = {}
    for r in rows:
        by_id.setdefault(r[0], r)
    out = {}
    for r in by_id.values():
        if r[1] is None or r[2] is None:
            continue
        out.setdefault((r[1], r[2]), []).append(r)
    result = {}
    for key, rs in out.items():
        win = max(rs, key=lambda r: (r[5], r[0]))
        result[key] = (win[3], win[4], min(r[5] for r in rs), win[5], len(rs))
    return result


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(versions)
def test_current_records_match_brute_force(spark, rows):
    # Made-up feed rows; copies of a record id repeat its first row exactly.
    first = {}
    for r in rows:
        first.setdefault(r[0], r)
    data = [first[r[0]] for r in rows]
    random.Random(len(data)).shuffle(data)
    df = spark.createDataFrame([(i, p, m, n, o, D("1.00"), t) for i, p, m, n, o, t in data],
                               schemas.BOOKING_FEED).repartition(3)
    got = {(r.property_id, r.month): (r.num_reservations, r.occupied_days, r.created_at,
                                      r.updated_at, r.versions)
           for r in current_bookings(df, versions=True).collect()}
    assert got == _brute_force(data)
