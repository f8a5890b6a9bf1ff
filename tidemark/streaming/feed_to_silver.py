"""Streaming upsert of a bronze change feed into silver, restartable from a checkpoint.

The feed folder (``changes/_commit_version=<n>/``, one file per version) is read as a
file stream, so each micro-batch holds whole versions. Besides the silver table the job
keeps a *winners* table: the current winning change per key, deletes included. Because
the upsert order is total, the winner over all versions equals the better of the stored
winner and the batch's rows, so a batch costs its own rows plus its touched keys, never
the whole history; late rows with older business times lose as they should.

Each batch writes new ``winners/snapshot-<id>-<attempt>`` and ``silver/snapshot-<id>-<attempt>``
folders; a restarted batch whose silver snapshot is complete is skipped, so no version is
applied twice, and a crashed attempt's folder is left unread.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import CHANGE_TYPE, COMMIT_VERSION, DELETE, UPDATE_PRE
from tidemark.operators.keys import anti, semi
from tidemark.operators.merge import cast_to
from tidemark.operators.ranking import single_winner_order, top_ranked
from tidemark.sources.lake import LakeFS


def _latest(fs: LakeFS, path: str) -> str | None:
    snaps = fs.snapshots(path)
    return f"{path}/{snaps[-1][2]}" if snaps else None


def merge_batch(
    spark: SparkSession,
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    keys: Sequence[str],
    tie_columns: Sequence[str],
    target_types: dict[str, str],
) -> None:
    """Merge one micro-batch of change rows into the winners and silver tables."""
    fs = LakeFS(spark)
    silver_dir, winners_dir = f"{state_dir}/silver", f"{state_dir}/winners"
    if any(v == batch_id for v, _, _ in fs.snapshots(silver_dir)):
        return
    rows = batch.where(F.col(CHANGE_TYPE) != UPDATE_PRE)
    columns = rows.columns
    winners_path = _latest(fs, winners_dir)
    # Distinct keys: a busy key must not be a large group on the right side of the joins.
    touched = rows.select(*keys).distinct()
    if winners_path is not None:
        stored = spark.read.parquet(winners_path)
        candidates = semi(stored, touched, keys, null_safe=True).select(*columns).unionByName(rows)
    else:
        stored = None
        candidates = rows
    new_winners = top_ranked(candidates, keys, single_winner_order(candidates, tie_columns), ties=False)
    kept_winners = anti(stored, touched, keys, null_safe=True) if stored is not None else None
    winners = new_winners if kept_winners is None else kept_winners.select(*columns).unionByName(new_winners)
    winners_path = fs.new_snapshot_dir(winners_dir, batch_id)
    winners.write.parquet(winners_path)
    fresh = spark.read.parquet(winners_path)
    changed = semi(fresh, touched, keys, null_safe=True)
    current = spark.read.parquet(_latest(fs, silver_dir))
    silver = cast_to(anti(current, touched, keys, null_safe=True), target_types).unionByName(
        cast_to(changed.where(F.col(CHANGE_TYPE) != DELETE), target_types)
    )
    silver.write.parquet(fs.new_snapshot_dir(silver_dir, batch_id))


def stream_feed_to_silver(
    spark: SparkSession,
    feed_dir: str,
    feed_schema: T.StructType,
    start_silver: DataFrame,
    state_dir: str,
    checkpoint_dir: str,
    keys: Sequence[str],
    tie_columns: Sequence[str],
    target_types: dict[str, str],
    versions_per_batch: int = 8,
) -> DataFrame:
    """Run the stream until the feed is drained (available-now) and return the final silver."""
    fs = LakeFS(spark)
    silver_dir = f"{state_dir}/silver"
    if _latest(fs, silver_dir) is None:
        cast_to(start_silver, target_types).write.parquet(fs.new_snapshot_dir(silver_dir, 0))
    stream = (
        spark.readStream.schema(feed_schema)
        .option("maxFilesPerTrigger", versions_per_batch)
        .option("basePath", feed_dir)
        .parquet(feed_dir)
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        merge_batch(spark, batch, batch_id + 1, state_dir, keys, tie_columns, target_types)

    query = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    query.awaitTermination()
    return spark.read.parquet(_latest(fs, silver_dir))


def feed_schema_with_version(schema: T.StructType) -> T.StructType:
    """A feed schema whose version column comes from the folder name."""
    fields = [f for f in schema.fields if f.name != COMMIT_VERSION]
    return T.StructType(fields + [T.StructField(COMMIT_VERSION, T.LongType())])
