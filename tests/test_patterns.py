import math
import random
from collections import defaultdict

import pandas as pd
import pytest
from tagflow.plans import history_jobs
from tagflow.sources.tables import Tables


def _brute_hotspots(pdf, cell=2.0, factor=3.0):
    pdf = pdf[pdf.to_x.notna() & pdf.to_y.notna() & ~((pdf.to_x == 0) & (pdf.to_y == 0))].copy()
    pdf["fac"] = pdf.to_fac.fillna("")
    pdf["cx"] = (pdf.to_x // cell).astype(int)
    pdf["cy"] = (pdf.to_y // cell).astype(int)
    out = []
    for fac, g in pdf.groupby("fac"):
        counts = g.groupby(["cx", "cy"]).epc_nbr.nunique()
        dense = {k for k, n in counts.items() if n >= min(counts.mean() * factor, counts.max())}
        seen = set()
        for start in sorted(dense):
            if start in seen:
                continue
            comp, stack = set(), [start]
            while stack:
                c = stack.pop()
                if c in comp:
                    continue
                comp.add(c)
                for dx in (-1, 0, 1):
                    for dy in (-1, 0, 1):
                        n = (c[0] + dx, c[1] + dy)
                        if n in dense and n not in comp:
                            stack.append(n)
            seen |= comp
            rows = g[[(x, y) in comp for x, y in zip(g.cx, g.cy)]]
            out.append((fac or None, len(comp), len(rows), rows.epc_nbr.nunique()))
    return sorted(out, key=lambda r: (r[0] or "", r[1], r[2], r[3]))


def test_hotspots_match_brute_force(spark, sf001):
    events = Tables(spark, sf001).location_hist
    got = history_jobs.hotspot_clusters(spark, sf001).toPandas()
    want = _brute_hotspots(events.select("epc_nbr", "to_fac", "to_x", "to_y").toPandas())
    have = sorted([(r.facility, r.cells, r.reports, r.tags) for r in got.itertuples()], key=lambda r: (r[0] or "", r[1], r[2], r[3]))
    assert have == want
    placed = events.where("to_x is not null and to_y is not null and not (to_x = 0 and to_y = 0)")
    assert {r.facility for r in got.itertuples()} == {r.to_fac for r in placed.select("to_fac").distinct().collect()}


def test_movement_anomaly_job_runs(spark, sf001):
    df = history_jobs.movement_anomaly_scores(spark, sf001)
    assert 0 < df.where("unusual").count() < df.count()
