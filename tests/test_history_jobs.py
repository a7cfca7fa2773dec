import pytest
from pyspark.sql import functions as F

from oracle import check, duck
from tagflow.plans import history_jobs

JOBS = ["min_distance_moves", "zone_transitions_only", "filter_crossings", "zone_transition_counts",
        "door_traffic_hourly", "zone_occupancy_hourly", "heavy_hitter_tags", "zone_dwell_times",
        "tag_path_distance", "missing_tags", "catalog_coverage"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(history_jobs, name)(spark, sf001)
    assert check(df, sf001, name) > 0


def test_approx_distinct_within_5_percent(spark, sf001):
    got = history_jobs.approx_distinct_tags_per_zone(spark, sf001).toPandas()
    exact = duck(sf001).execute(
        "SELECT to_fac, to_zone, date_trunc('hour', obsv_time) AS hour, count(DISTINCT epc_nbr) AS n "
        "FROM location_hist GROUP BY 1, 2, 3").df()
    assert len(got) == len(exact)
    m = {(r.to_fac, r.to_zone, r.hour.tz_localize(None) if r.hour.tzinfo else r.hour): r.n for r in exact.itertuples()}
    for r in got.itertuples():
        n = m[(r.to_fac, r.to_zone, r.hour)]
        assert abs(r.approx_tags - n) <= 0.05 * n


def _k(x):
    return "<null>" if x is None or x != x else x


def test_dwell_quantiles_are_actual_values_near_rank(spark, sf001):
    q = history_jobs.approx_dwell_quantiles(spark, sf001).toPandas()
    v = history_jobs.zone_dwell_times(spark, sf001).where(F.col("dwell_s").isNotNull()).toPandas()
    groups = {}
    for r in v.itertuples():
        groups.setdefault((_k(r.to_fac), _k(r.to_zone)), []).append(r.dwell_s)
    for r in q.itertuples():
        g = sorted(groups[(_k(r.to_fac), _k(r.to_zone))])
        assert len(g) == r.visits
        for target, val in ((0.5, r.p50_s), (0.95, r.p95_s)):
            assert val in g
            lo = sum(1 for x in g if x < val)
            hi = sum(1 for x in g if x <= val)
            want = target * len(g)
            assert lo - 0.01 * len(g) - 1 <= want <= hi + 0.01 * len(g) + 1
