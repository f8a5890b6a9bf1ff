"""Every job with reference SQL equals it, as a multiset, on the small and the odd tables."""

from __future__ import annotations

import pytest

from oracle import assert_same, sql_text
from tidemark.plans import  feed_jobs, snapshots


def test_strict_merge_matches_sql_or_fails_on_conflicts(spark, sf_small, sf_odd):
    for base in (sf_small, sf_odd):
        conflicts = feed_jobs.strict_merge_conflicts(spark, base).count()
        if conflicts:
            with pytest.raises(Exception, match="MergeConflictError"):
                feed_jobs.silver_merge_strict(spark, base)
        else:
            assert_same(feed_jobs.silver_merge_strict(spark, base), base, sql_text("strict_merged_silver"))
