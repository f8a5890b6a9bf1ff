"""Histories, compacted feeds and totals stay right however a feed is split (rows made up)."""

from __future__ import annotations

import os
import random

import pytest
from pyspark.sql import functions as F

from oracle import assert_same, sql_text
from tidemark.functions.columns import COMMIT_VERSION
from tidemark.plans import feed_history, feed_jobs
from tidemark.streaming import sales_totals


@pytest.fixture(scope="module")
def feed_dir(spark, tmp_path_factory):
    """Few keys with many versions, late rows, deletes, moves between malls, NULLs and repeats."""
    rng, rows = random.Random(8), []
    for version in range(1, 13):
        for _ in range(25):
            kind = rng.choice(("insert", "update_postimage", "delete", "update_preimage"))
            day = rng.choice((None, *range(1, 20)))
            row = (
                rng.choice((None, 1, 2, 3, 4, 5, 6)), "C", rng.choice(("Toys", None)), rng.choice((1.0, 2.5, None)), rng.choice((9.99, 0.1, None)),
                rng.choice(("2024-01-05", "2024-02-01", None)), rng.choice(("North", "south", None)),
                None if day is None else f"2024-03-{day:02} 10:00:00", kind, version, f"2024-04-{version:02} 00:00:00",
            )
            rows += [row] * rng.choice((1, 1, 2))
    schema = spark.read.parquet(f"{os.environ['TEST_DATA_DIR']}/sf0.001/bronze_feed.parquet").schema
    text = spark.createDataFrame(rows, "a long, b string, c string, d double, e double, f string, g string, h string, i string, j long, k string")
    path = tmp_path_factory.mktemp("feed")
    text.select(*[F.col(c).cast(f.dataType).alias(f.name) for c, f in zip(text.columns, schema.fields)]).coalesce(1).write.parquet(f"{path}/rows")
    next((path / "rows").glob("part-*.parquet")).rename(path / "bronze_feed.parquet")
    return str(path)


@pytest.mark.parametrize("version", (0, 1, 6, 11, 12))
def test_old_history_and_patch_give_the_new_history(spark, feed_dir, version):
    patch = feed_history.scd2_merge_pending_versions(spark, feed_dir, version).cache()
    feed = spark.read.parquet(f"{feed_dir}/bronze_feed.parquet")
    history = lambda rows: {tuple(r)[:1] + (r.valid_from,): tuple(r) for r in rows.collect()}
    new = history(feed_jobs.scd2_history_from_feed(spark, feed_dir))
    early = feed.where(F.col(COMMIT_VERSION) <= version)
    held = history(feed_history.as_history(feed_history.next_time(feed_history.feed_versions(early), ("invoice_no",), "Effective_TimeStamp")))
    for action, *row in patch.collect():
        key = (row[0], row[8])
        assert (key in held) == (action != "insert")
        if action == "delete":
            del held[key]
        else:
            assert held.get(key) != tuple(row)
            held[key] = tuple(row)
    assert held == new
    assert patch.count() == (0 if version == 12 else len(new) if version == 0 else patch.count())


def test_compacted_feed_gives_the_same_states(spark, feed_dir):
    feed = spark.read.parquet(f"{feed_dir}/bronze_feed.parquet")
    short = feed_history.compact_feed_history(spark, feed_dir, 6)
    assert short.count() < feed.count() and short.schema == feed.schema
    for version in (6, 7, 12):
        a, b = (feed_jobs.state_as_of(f, version) for f in (feed, short))
        assert sorted(map(repr, a.collect())) == sorted(map(repr, b.collect()))
    again = feed_history.compacted(short, 6)
    assert sorted(map(repr, again.collect())) == sorted(map(repr, short.collect()))


@pytest.mark.parametrize("cuts", ((12,), (1, 2, 3, 7, 12), (6, 12)))
def test_totals_do_not_depend_on_the_batches(spark, feed_dir, tmp_path, cuts):
    feed = spark.read.parquet(f"{feed_dir}/bronze_feed.parquet")
    done = 0
    for batch, last in enumerate(cuts):
        rows = feed.where(F.col(COMMIT_VERSION).between(done + 1, last))
        # The second call stands for a batch that is repeated after a restart.
        for _ in range(2):
            sales_totals.apply_batch(spark, rows, batch, str(tmp_path))
        done = last
    assert_same(sales_totals.current_totals(spark, str(tmp_path)), feed_dir, sql_text("invoice_sales_totals"))
