"""Sales totals kept up to date from a change feed, also when invoices change or vanish.

Every micro-batch finds the invoices whose newest change is another one now. What the old one
had added to its total is taken back, and what the new one adds is counted. The order of changes
is total, so any split of the feed into batches gives the same totals.

State is only ever added to: ``winners/snapshot-<batch>-<attempt>`` holds the new winners of a
batch and ``changes/snapshot-<batch>-<attempt>`` what it changed. A batch counts once its changes are
complete; a batch that is repeated after that does nothing. Totals are the sum of all changes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.functions.columns import CHANGE_TYPE, COMMIT_VERSION, DELETE, UPDATE_PRE
from tidemark.operators.keys import semi
from tidemark.operators.ranking import single_winner_order, top_ranked
from tidemark.plans.feed_jobs import FEED_KEYS, TIE_COLUMNS
from tidemark.plans.silver import SilverTable
from tidemark.sources.lake import LakeFS

GROUP = ("shopping_mall", "category", "month")
# Decimals, so that taking an amount back leaves nothing behind.
QUANTITY, PRICE = "decimal(20,6)", "decimal(15,2)"


def _complete(fs: LakeFS, path: str, before: int) -> list[str]:
    """The last complete folder of every earlier batch."""
    return list({v: f"{path}/{name}" for v, _, name in fs.snapshots(path) if v < before}.values())


def contributions(winners: DataFrame, sign: int) -> DataFrame:
    """What each live winner adds to its total, or takes from it."""
    quantity = F.coalesce(F.col("quantity").cast(QUANTITY), F.lit(0).cast(QUANTITY))
    price = F.coalesce(F.col("price").cast("string").cast(PRICE), F.lit(0).cast(PRICE))
    return winners.where(F.col(CHANGE_TYPE) != DELETE).select(
        "shopping_mall", "category", F.trunc("invoice_date", "month").alias("month"),
        F.lit(sign).alias("invoices"), (sign * quantity).alias("quantity"), (sign * quantity * price).alias("revenue"),
    )


def summed(parts: DataFrame) -> DataFrame:
    return parts.groupBy(*GROUP).agg(*[F.sum(c).alias(c) for c in ("invoices", "quantity", "revenue")])


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the changes that one batch of feed rows makes to the totals."""
    fs, winners_dir, changes_dir = LakeFS(spark), f"{state_dir}/winners", f"{state_dir}/changes"
    if any(v == batch_id for v, _, _ in fs.snapshots(changes_dir)):
        return
    best = lambda rows: top_ranked(rows, FEED_KEYS, single_winner_order(rows, TIE_COLUMNS), ties=False)
    rows = batch.where(F.col(CHANGE_TYPE) != UPDATE_PRE).select(*FEED_KEYS, *TIE_COLUMNS, "Effective_TimeStamp", CHANGE_TYPE, COMMIT_VERSION)
    earlier = _complete(fs, winners_dir, batch_id)
    stored = spark.read.schema(rows.schema).parquet(*earlier) if earlier else rows.limit(0)
    old = best(semi(stored, rows.select(*FEED_KEYS).distinct(), FEED_KEYS, null_safe=True))
    target = fs.new_snapshot_dir(winners_dir, batch_id)
    best(old.unionByName(rows)).write.parquet(target)
    new = spark.read.schema(rows.schema).parquet(target)
    changes = summed(contributions(old, -1).unionByName(contributions(new, 1)))
    changes.where("invoices != 0 or quantity != 0 or revenue != 0").write.parquet(fs.new_snapshot_dir(changes_dir, batch_id))


def current_totals(spark: SparkSession, state_dir: str) -> DataFrame:
    """Totals over all batches applied so far; groups without an invoice are absent."""
    changes = spark.read.parquet(*_complete(LakeFS(spark), f"{state_dir}/changes", 2**62))
    return summed(changes).where("invoices > 0").select(
        *GROUP, F.col("invoices").cast("long").alias("invoices"),
        F.col("quantity").cast("double").alias("quantity"), F.col("revenue").cast("double").alias("revenue"),
    )


def stream_totals(
    spark: SparkSession, feed_dir: str, feed_schema: T.StructType, state_dir: str, checkpoint_dir: str, table: SilverTable,
    versions_per_batch: int = 8,
) -> DataFrame:
    """Apply the feed versions that are new since the last call, and store the totals as a table.

    Every version is one file, so batches hold whole versions; the checkpoint knows those applied.
    """
    stream = (
        spark.readStream.schema(feed_schema).option("maxFilesPerTrigger", versions_per_batch).option("basePath", feed_dir).parquet(feed_dir)
    )
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: apply_batch(spark, batch, batch_id, state_dir))
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    batches = LakeFS(spark).snapshots(f"{state_dir}/changes")
    table.publish(current_totals(spark, state_dir), batches[-1][0])
    return table.current()
