"""WARC records of web pages, and a Merkle audit of two copies of an archive.

An index tells where the records of each file lie, with their digests. Entries are grouped by
ranges of their offset, ranges by larger ranges, up to the whole file, and every node's digest
covers those below. The audit compares the file digests of two copies and follows only branches
that differ. Inside the differing ranges it aligns records by page, since a lost or shortened
record moves all that follow it.

Indexes are made from lengths and digests alone; record bodies are never shuffled for an audit.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.texts import plain

FILE_BYTES = 64_000_000
# Bytes of the smallest offset range, and how many ranges make up the next larger one.
RANGE_BYTES = 1 << 20
FAN_OUT = 16


def record_bytes(url: Column, body: Column, key: Column, date: str) -> Column:
    """A WARC/1.1 resource record."""
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: "), url,
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Record-ID: <urn:sha256:"), key,
        F.lit(">\r\nContent-Type: text/html\r\nContent-Length: "), F.octet_length(body).cast("string"),
        F.lit("\r\n\r\n"),
    )
    return F.concat(head.cast("binary"), body.cast("binary"), F.lit("\r\n\r\n").cast("binary"))


def records(pages: DataFrame, date: str = "2026-01-01T00:00:00Z") -> DataFrame:
    """``(page_id, url, key, record)``: one WARC record per page. Null URLs and pages are empty."""
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(""))
    rows = plain(pages, "page_id", "url", "html").select("page_id", text("url").alias("url"), text("html").alias("html"))
    rows = rows.withColumn("key", F.sha2(F.concat_ws("\n", F.col("page_id").cast("string"), "url", "html"), 256))
    return rows.select("page_id", "url", "key", record_bytes(F.col("url"), F.col("html"), F.col("key"), date).alias("record"))


def file_count(records: DataFrame) -> int:
    """How many files keep each near ``FILE_BYTES``."""
    return 1 + (records.agg(F.sum(F.octet_length("record").cast("long"))).first()[0] or 0) // FILE_BYTES


def index(records: DataFrame, files: int) -> DataFrame:
    """``(page_id, key, file, offset, length, copies, digest)``: where the records lie in ``files`` files.

    Records are dealt to files by hash and ordered by URL and page_id within a file. Equal records
    lie in runs of ``copies`` that fill at most one range, and the runs are dealt to files too, so
    that no file grows with the number of repeated rows.
    """
    length = F.octet_length("record").cast("long")
    each = records.select("page_id", "url", "key", length.alias("length"), F.sha2("record", 256).alias("digest"))
    equal = each.groupBy(*each.columns).agg(F.count("*").alias("n"))
    most = F.greatest(F.lit(1).cast("long"), F.floor(F.lit(RANGE_BYTES) / F.col("length")))
    runs = equal.withColumn("most", most).withColumn("run", F.explode(F.expr("sequence(0, (n - 1) div most)")))
    runs = runs.withColumn("copies", F.least("most", F.col("n") - F.col("run") * F.col("most")))
    runs = runs.withColumn("file", F.pmod(F.xxhash64("key", "run"), F.lit(files)))
    before = Window.partitionBy("file").orderBy("url", "page_id", "key", "digest", "run").rowsBetween(Window.unboundedPreceding, -1)
    offset = F.coalesce(F.sum(F.col("length") * F.col("copies")).over(before), F.lit(0).cast("long"))
    return runs.select("page_id", "key", "file", offset.alias("offset"), "length", "copies", "digest")


def archive(pages: DataFrame) -> DataFrame:
    """``(page_id, file, offset, copies, record)``: the content of every file of an archive of pages.

    ``copies`` equal records follow each other from ``offset`` on.
    """
    rows = records(pages)
    bodies = rows.groupBy("key").agg(F.any_value("record").alias("record"))
    return index(rows, file_count(rows)).join(bodies, "key").select("page_id", "file", "offset", "copies", "record")


def range_nodes(below: DataFrame, span: int) -> DataFrame:
    """One node per range of ``span`` bytes, with the digest of the entries in it, in order."""
    entries = F.array_sort(F.collect_list(F.struct("offset", "digest")))
    listed = F.array_join(F.transform(entries, lambda e: F.concat_ws(":", e["offset"].cast("string"), e["digest"])), "\n")
    return below.groupBy("file", range_start(span).alias("start")).agg(F.sha2(listed, 256).alias("digest")).withColumnRenamed("start", "offset")


def range_start(span: int) -> Column:
    return F.col("offset") - F.pmod("offset", F.lit(span))


def tree(entries: DataFrame, height: int) -> list[DataFrame]:
    """Node tables from the smallest ranges up to one node per file; each is written once."""
    nodes = entries.select("file", "offset", F.concat_ws("*", "digest", F.col("copies").cast("string")).alias("digest"))
    levels = []
    for k in range(height):
        nodes = stored(range_nodes(nodes, RANGE_BYTES * FAN_OUT**k), "nodes")
        levels.append(nodes)
    return levels


def within(below: DataFrame, ranges: DataFrame, span: int) -> DataFrame:
    """Nodes or entries that lie in the given ranges of ``span`` bytes."""
    parents = ranges.select(F.col("file").alias("its_file"), F.col("offset").alias("start"))
    return below.join(parents, (F.col("file") == F.col("its_file")) & (range_start(span) == F.col("start")), "left_semi")


def differing(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """File and offset of nodes whose digest differs, or that only one copy has."""
    a, b = ours.alias("a"), theirs.alias("b")
    joined = a.join(b, ["file", "offset"], "full")
    return joined.where(~F.col("a.digest").eqNullSafe(F.col("b.digest"))).select("file", "offset")


def audit(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """``(file, offset, page_id, status, copies)`` of the records that differ between two copies.

    Both are tables as ``index`` gives them, for the same number of files. Status is ``changed``,
    ``missing`` (only the first copy has the record) or ``extra``; ``copies`` tells how many records
    of the page it concerns, and ``offset`` where the first of them lies, in the first copy if it
    has one. Records that only moved within a file are no difference. Equal copies, and two empty
    ones, give no rows.
    """
    ours, theirs = stored(ours, "index"), stored(theirs, "index")
    last = ours.select("offset").union(theirs.select("offset")).agg(F.max("offset")).first()[0] or 0
    height = 1
    while RANGE_BYTES * FAN_OUT ** (height - 1) <= last:
        height += 1
    left, right = tree(ours, height), tree(theirs, height)
    wrong = stored(differing(left[-1], right[-1]), "wrong")
    for k in range(height - 2, -1, -1):
        span = RANGE_BYTES * FAN_OUT ** (k + 1)
        wrong = stored(differing(*(within(side[k], wrong, span) for side in (left, right))), "wrong")
    return unmatched(*(within(side, wrong, RANGE_BYTES) for side in (ours, theirs)))


def unmatched(ours: DataFrame, theirs: DataFrame) -> DataFrame:
    """What is left of two lists of records after equal ones of the same page cancel out."""
    side = lambda rows, sign: rows.select("file", "page_id", "digest", "offset", (F.col("copies") * sign).alias("copies"))
    left = side(ours, 1).union(side(theirs, -1)).groupBy("file", "page_id", "digest").agg(
        F.sum("copies").alias("n"),
        F.min(F.when(F.col("copies") > 0, F.col("offset"))).alias("ours"),
        F.min(F.when(F.col("copies") < 0, F.col("offset"))).alias("theirs"),
    )
    total = lambda n: F.sum(F.greatest(n, F.lit(0)))
    pages = left.where("n != 0").groupBy("file", "page_id").agg(
        total(F.col("n")).alias("lost"), total(-F.col("n")).alias("new"),
        F.coalesce(F.min(F.when(F.col("n") > 0, F.col("ours"))), F.min("theirs")).alias("offset"),
    )
    both = F.least("lost", "new")
    kinds = (("changed", both), ("missing", F.col("lost") - both), ("extra", F.col("new") - both))
    found = F.explode(F.array(*(F.struct(F.lit(k).alias("status"), n.alias("copies")) for k, n in kinds)))
    return pages.select("file", "offset", "page_id", found.alias("found")).select("file", "offset", "page_id", "found.*").where("copies > 0")
