import datetime as dt
import random

from pyspark.sql import functions as F

from tagflow.operators import graph
from tagflow.plans import history_jobs
from tagflow.sources.tables import Tables


def _union_find_groups(rows, within_s=2.0):
    """Brute force: link every qualifying pair, then union-find."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for i, a in enumerate(rows):
        for b in rows[i + 1:]:
            if None in a[:3] or None in b[:3] or a[:3] != b[:3]:
                continue
            if abs((a[4] - b[4]).total_seconds()) <= within_s and a[3] != b[3]:
                ra, rb = find(a[3]), find(b[3])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for x in list(parent):
        groups.setdefault(find(x), set()).add(x)
    out = {}
    for members in groups.values():
        if len(members) >= 2:
            for m in members:
                out[m] = (min(members), len(members))
    return out


def test_components_match_brute_force_on_built_rows(spark):
    rnd = random.Random(7)
    t0 = dt.datetime(2026, 3, 2, 8, 0, 0)
    rows = []
    for i in range(300):
        door = rnd.choice([("dock-a", "DOOR 1", "IN"), ("dock-a", "DOOR 1", "OUT"), ("dock-b", "DOOR 2", "IN"),
                           ("dock-b", None, "IN")])
        rows.append((*door, f"T{rnd.randrange(60):03d}", t0 + dt.timedelta(milliseconds=rnd.randrange(0, 400_000))))
    # Exactly 2 s apart links; 2 s and a microsecond does not.
    rows += [("dock-c", "DOOR 9", "IN", "X1", t0), ("dock-c", "DOOR 9", "IN", "X2", t0 + dt.timedelta(seconds=2)),
             ("dock-c", "DOOR 9", "IN", "X3", t0 + dt.timedelta(seconds=4, microseconds=1))]
    df = spark.createDataFrame(rows, "job_name string, threshold string, to_zone string, epc_nbr string, "
                                     "observation_time timestamp")
    got = {r.epc_nbr: (r.group_id, r.group_size) for r in graph.co_travel_groups(df).collect()}
    assert got == _union_find_groups(rows)
    assert got["X1"] == ("X1", 2) and "X3" not in got


def test_co_travel_groups_on_table(spark, sf001):
    out = history_jobs.co_travel_groups(spark, sf001)
    rows = [tuple(r) for r in Tables(spark, sf001).crossing_hist.select(
        "job_name", "threshold", "to_zone", "epc_nbr", "observation_time").collect()]
    want = _union_find_groups(sorted(rows, key=lambda r: r[4]))
    got = {r.epc_nbr: (r.group_id, r.group_size) for r in out.collect()}
    assert got == want and len(got) > 0
