import datetime as dt

import pytest

from oracle import check
from tagflow.operators import journeys as jn
from tagflow.plans import journey_jobs

JOBS = ["trace_items", "stock_ledger_hourly", "zone_capacity_alerts", "dwell_before_exit", "shelf_availability", "clean_location_history"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    assert check(getattr(journey_jobs, name)(spark, sf001), sf001, name) > 0


T0 = dt.datetime(2026, 3, 2, 8)


def _at(minutes):
    return T0 + dt.timedelta(minutes=minutes)


def _reports(spark, rows):
    return spark.createDataFrame([(tag, _at(m), "F", zone) for tag, m, zone in rows], "epc_nbr string, obsv_time timestamp, to_fac string, to_zone string")


def _catalog(spark):
    return spark.createDataFrame([], "upc string, priority long, description string")


def test_a_report_comes_before_a_crossing_of_the_same_time(spark):
    """Made-up tag: in zone Z from 8:00 through 9:30, past a door at 8:30 and again in Z after it."""
    reports = _reports(spark, [("T", 0, "Z"), ("T", 30, "Z"), ("T", 40, "Z"), ("T", 90, "Z"), ("T", 91, None)])
    doors = spark.createDataFrame([("T", _at(30), "IN", "D", "J"), ("T", _at(92), "OUT", "D", "J")],
                                  "epc_nbr string, observation_time timestamp, to_zone string, threshold string, job_name string")
    got = [(r.step, r.kind, r.place, r.direction, r.start_time, r.end_time, r.events) for r in jn.traces(reports, doors, _catalog(spark)).orderBy("step").collect()]
    assert got == [(1, "zone", "Z", None, _at(0), _at(30), 2), (2, "door", "D", "IN", _at(30), _at(30), 1), (3, "zone", "Z", None, _at(40), _at(90), 2),
                   (4, "zone", None, None, _at(91), _at(91), 1), (5, "door", "D", "OUT", _at(92), _at(92), 1)]


def test_stock_ledger_balances(spark, sf0001):
    got = journey_jobs.stock_ledger_hourly(spark, sf0001).toPandas().sort_values("hour")
    assert (got["closing"] == got["opening"] + got["arrived"] - got["departed"]).all()
    before = got.groupby(["upc_nbr", "facility", "zone_name"])["closing"].shift(fill_value=0)
    assert len(got) and (got["opening"] == before).all()


def test_crowded_hours_include_quiet_ones_and_no_false_peaks(spark):
    """Made-up tags: A and B are in Z from 8:10; at 10:00 sharp B leaves as C comes, and D comes for a minute at 10:30."""
    reports = _reports(spark, [("A", 10, "Z"), ("B", 10, "Z"), ("B", 120, "Y"), ("C", 120, "Z"), ("D", 150, "Z"), ("D", 151, None), ("C", 180, "Y"), ("A", 250, "Y")])
    limits = spark.createDataFrame([("F", "Z", 1), ("F", "Y", None), ("F", "closed", 0)], "facility string, zone_name string, capacity long")
    got = sorted((r.hour, r.peak_tags) for r in jn.crowded_hours(reports, limits).collect())
    assert got == [(_at(0), 2), (_at(60), 2), (_at(120), 3)]
    assert jn.crowded_hours(reports.limit(0), limits).count() == 0
