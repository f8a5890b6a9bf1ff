"""Two-level validity chaining equals a plain per-key 'next time' on made-up versions."""

from __future__ import annotations

import datetime as dt
import random


def test_exact_percentiles_across_buckets(spark):
    from tidemark.plans.landing_jobs import exact_percentiles

    rng = random.Random(11)
    rows = [("a", rng.randrange(-50, 500)) for _ in range(400)] + [("b", 5)] * 3 + [("c", v) for v in range(1, 101)]
    df = spark.createDataFrame(rows, "source_name string, latency bigint")
    got = {r["source_name"]: r for r in exact_percentiles(df, "source_name", "latency", bucket_width=7).collect()}
    for s in ("a", "b", "c"):
        vs = sorted(v for src, v in rows if src == s)
        for p in (50, 90, 99):
            want = next(v for v in vs if sum(1 for x in vs if x <= v) * 100 >= len(vs) * p)
            assert got[s][f"p{p}"] == want
        assert got[s]["lines"] == len(vs) and got[s]["max_seconds"] == vs[-1]
