"""Property tests: random small feeds against a brute-force model of the rules."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from tidemark.operators.merge import upsert_merge
from tidemark.operators.ranking import latest_per_key_single, latest_per_key_with_ties

FEED = "k bigint, v string, Effective_TimeStamp timestamp, _change_type string, _commit_version bigint"
TARGET = "k bigint, v string, Effective_TimeStamp timestamp"
TYPES = {"k": "bigint", "v": "string", "Effective_TimeStamp": "timestamp"}
BASE = dt.datetime(2024, 1, 1)

rows = st.lists(
    st.tuples(
        st.one_of(st.none(), st.integers(0, 3)),
        st.sampled_from(["a", "b", "c", None]),
        st.one_of(st.none(), st.integers(0, 3).map(lambda h: BASE + dt.timedelta(hours=h))),
        st.sampled_from(["insert", "delete", "update_postimage", "update_preimage"]),
        st.integers(1, 3),
    ),
    max_size=12,
)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def _desc(v):
    return (v is None, None if v is None else -v.timestamp() if isinstance(v, dt.datetime) else v)


def _winner_key(r):
    k, v, t, c, ver = r
    return (
        t is None, -(t.timestamp()) if t else 0, -ver, c == "delete", v is None, tuple(-ord(ch) for ch in v) if v else (),
    )


def model_winners(feed):
    groups = {}
    for r in feed:
        if r[3] == "update_preimage":
            continue
        groups.setdefault(r[0], []).append(r)
    return {k: sorted(g, key=_winner_key)[0] for k, g in groups.items()}


def model_ties(feed):
    groups = {}
    for r in feed:
        groups.setdefault(r[0], []).append(r)
    out = []
    for g in groups.values():
        best = min((r[2] is None, -(r[2].timestamp()) if r[2] else 0, -r[4]) for r in g)
        out += [r for r in g if (r[2] is None, -(r[2].timestamp()) if r[2] else 0, -r[4]) == best]
    return sorted(out, key=repr)


@SETTINGS
@given(feed=rows)
def test_ties_match_model(spark, feed):
    df = spark.createDataFrame(feed, FEED)
    got = sorted((tuple(r) for r in latest_per_key_with_ties(df, ["k"]).collect()), key=repr)
    assert got == model_ties(feed)


@SETTINGS
@given(feed=rows, target=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 5)), st.sampled_from(["x", "y"])), max_size=6))
def test_upsert_matches_model_and_is_idempotent(spark, feed, target):
    tgt = spark.createDataFrame([(k, v, BASE) for k, v in target], TARGET)
    winners = latest_per_key_single(spark.createDataFrame(feed, FEED), ["k"], ["v"])
    once = upsert_merge(tgt, winners, ["k"], TYPES)
    model = model_winners(feed)
    expect = [(k, v) for k, v in target if k not in model] + [(w[0], w[1]) for w in model.values() if w[3] != "delete"]
    got = [(r["k"], r["v"]) for r in once.collect()]
    assert sorted(got, key=repr) == sorted(expect, key=repr)
    twice = upsert_merge(once, winners, ["k"], TYPES)
    assert sorted(map(tuple, twice.collect()), key=repr) == sorted(map(tuple, once.collect()), key=repr)
