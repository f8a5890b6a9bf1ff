"""The stages of the corpus pipeline in sequence, on repeated rows and missing ids."""

from __future__ import annotations

import random
from collections import Counter

from pyspark.sql import functions as F

import corpus_pipeline
from tidemark.llm.storage import stored


def test_one_row_of_each_group_of_copies_reaches_the_end(spark, tmp_path):
    """Made up: texts that share no passage, copied under equal, other and missing ids."""
    rng = random.Random(3)
    prose = lambda: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(120))
    same_id, no_id, two_ids, shared_id, other, alone = (prose() for _ in range(6))
    rows = [
        *[(1, same_id)] * 3, *[(None, no_id)] * 3, (None, two_ids), (5, two_ids), (4, two_ids),
        (7, shared_id), (7, other), (6, shared_id), (None, alone),
    ]
    docs = spark.createDataFrame([(i, t, "x", "made up", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    # Names that stages use for columns of their own.
    clashing = ("mark", "spans", "kept", "other_id", "overlap", "overlap_0", "others", "row", "doc", "a.b")
    docs = docs.withColumns({c: F.lit(f"its {c}") for c in clashing})
    docs.repartition(4).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")

    expected = Counter([(1, same_id), (None, no_id), (4, two_ids), (6, shared_id), (7, other), (None, alone)])
    docs = spark.read.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, str(tmp_path)), name.replace(" ", "-"))
        assert {tuple(r)[5:] for r in docs.collect()} == {tuple(f"its {c}" for c in clashing)}, name
        if name != "toxicity":
            assert Counter((r.doc_id, r.text) for r in docs.collect()) == expected, name
    tokens = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(r.doc_id for r in tokens) == Counter(i for i, _ in expected.elements())
    assert all(r.ids and r.lossless for r in tokens)
