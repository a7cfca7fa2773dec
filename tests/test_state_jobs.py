import pytest

from oracle import check
from tagflow.plans import state_jobs

JOBS = ["latest_location_per_tag", "latest_crossing_per_tag", "location_state", "crossing_state", "fill_absent",
        "merge_states", "upsert_master", "count_inventory", "upsert_inventory", "expire_inventory",
        "load_catalog", "match_catalog"]


@pytest.mark.parametrize("name", JOBS)
def test_job_matches_sql(spark, sf001, name):
    df = getattr(state_jobs, name)(spark, sf001)
    assert check(df, sf001, name) > 0
