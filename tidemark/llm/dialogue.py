"""Repair of conversations whose turns do not alternate between user and assistant.

A sound conversation has the role initials ``(s?(ua)+)?``: an optional system turn, then pairs of
a user and an assistant turn, or no turn at all. The cheapest edits that lead there are found by
aligning the turns with every feasible length of that alternating string (Wagner-Fischer), only
near the diagonal that the best alignment so far allows (Ukkonen). Of equally cheap audits, the
strings of edit initials, the first in ASCII order counts.

Long conversations are aligned in blocks of turns, once for each role that may stand before a
block and each that may end it. Joining the blocks takes their costs alone, so a conversation of
any length is spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.texts import plain

# Costs of the edits; keeping a turn is free, and a truncated turn that stays adds one.
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN = "blank", "duplicate", "truncated"
# Turns aligned at a time.
BLOCK_TURNS = 32
# What may stand before a block: nothing, or a turn with this initial.
ENTRIES = ("", "s", "u", "a")
# Inserts that complete a conversation after its last turn.
CLOSING = {"": "", "s": "II", "u": "I", "a": ""}
LEGAL_PAIRS = ("su", "ua", "au")
ROLES = {"u": "user", "a": "assistant"}

PATHS = "array<struct<entry string, exit string, cost int, audit string>>"
CHOICE = "struct<cost long, illegal long, steps array<struct<start long, entry string, exit string, closing string>>>"


def targets(entry: str, length: int) -> list[str]:
    """Role initials that may follow ``entry``, of the given length."""
    alternating = "ua" * (length // 2 + 1)
    if entry == "u":
        return [alternating[1:][:length]]
    return [alternating[:length]] + (["s" + alternating[: length - 1]] if not entry and length else [])


def align(initials: str, states: str, target: str, limit: int) -> tuple[int, str] | None:
    """The cheapest edits that give ``target``, if they cost no more than ``limit``.

    A state is ``x`` for a turn to delete, ``t`` for a truncated one, else ``k``. The last edit
    concerns the last turn: what is inserted after it belongs to the next block.
    """
    n, m = len(initials), len(target)

    def edits(i: int, j: int) -> Iterator[tuple[str, int, int, int]]:
        """Edits from turn ``i`` and target place ``j`` on, by initial, and where they lead."""
        yield "D", DELETE, i + 1, j
        if j < m:
            stays = TRUNCATED if states[i] == "t" else 0
            if target[j] != "s":
                yield "I", INSERT, i, j + 1
            if states[i] != "x" and initials[i] == target[j]:
                yield "K", stays, i + 1, j + 1
            elif states[i] != "x" and target[j] != "s":
                yield "R", REROLE + stays, i + 1, j + 1

    rest: dict[tuple[int, int], int] = {(n, m): 0}
    far = limit + 1
    for i in range(n - 1, -1, -1):
        # Beyond the band, deletions or inserts alone cost more than the limit.
        for j in range(min(m, i + limit // INSERT), max(0, i - limit // DELETE) - 1, -1):
            rest[i, j] = min(cost + rest.get((k, h), far) for _, cost, k, h in edits(i, j))
    total = rest.get((0, 0), far)
    if total > limit:
        return None
    i, j, audit = 0, 0, []
    while i < n:
        letter, _, i, j = next(e for e in edits(i, j) if e[1] + rest.get(e[2:], far) == rest[i, j])
        audit.append(letter)
    return total, "".join(audit)


@lru_cache(maxsize=100_000)
def block_paths(initials: str, states: str) -> list[tuple[str, str, int, str]]:
    """The best edits of a block for every role before and at the end of it, in audit order."""
    kept = len(states) - states.count("x")
    found = []
    for entry in ENTRIES:
        by_exit: dict[str, list[tuple[int, str]]] = {}
        for length in range(3 * len(initials) + 3):
            least = DELETE * (len(states) - kept) + (DELETE * (kept - length) if length < kept else INSERT * (length - kept))
            for target in targets(entry, length):
                by_exit.setdefault((entry + target)[-1:], []).append((least, target))
        for exit_role, lengths in by_exit.items():
            best: tuple[int, str] | None = None
            for least, target in sorted(lengths):
                limit = best[0] if best else DELETE * len(initials) + INSERT * len(target)
                if least > limit:
                    break
                other = align(initials, states, target, limit)
                best = min(filter(None, (best, other)), default=None)
            if best:
                found.append((entry, exit_role, *best))
    return sorted(found, key=lambda path: path[3])


def choose(blocks: list) -> tuple[int, int, list[tuple[int, str, str, str]]]:
    """The cheapest way through a conversation's blocks, its cost, and all illegal neighbours.

    From one entry, audits of different exits differ within the block, so the first block
    where two ways part decides their order.
    """
    rest = [{role: INSERT * len(inserts) for role, inserts in CLOSING.items()}]
    for block in reversed(blocks):
        costs: dict[str, int] = {}
        for path in block["paths"]:
            if path["exit"] in rest[-1]:
                cost = path["cost"] + rest[-1][path["exit"]]
                costs[path["entry"]] = min(cost, costs.get(path["entry"], cost))
        rest.append(costs)
    rest.reverse()
    entry, steps = "", []
    for k, block in enumerate(blocks):
        path = next(
            p for p in block["paths"] if p["entry"] == entry and p["cost"] + rest[k + 1].get(p["exit"], rest[k][entry] + 1) == rest[k][entry]
        )
        last = k + 1 == len(blocks)
        steps.append((block["start"], entry, path["exit"], CLOSING[path["exit"]] if last else ""))
        entry = path["exit"]
    borders = sum(a["initials"][-1] + b["initials"][0] not in LEGAL_PAIRS for a, b in zip(blocks, blocks[1:]))
    inside = sum(b["illegal"] for b in blocks)
    return rest[0][""], borders + inside, steps


def edit_roles(initials: str, audit: str, entry: str) -> list[tuple[str, int | None, str | None]]:
    """Per edit: its initial, the turn it concerns, and the role that it sets."""
    before, turn, out = entry, 0, []
    for letter in audit:
        own = None if letter == "I" else turn
        turn += letter != "I"
        if letter == "D":
            out.append((letter, own, None))
            continue
        before = initials[own] if letter == "K" else "a" if before == "u" else "u"
        out.append((letter, own, None if letter == "K" else ROLES[before]))
    return out


def with_faults(conversations: DataFrame) -> DataFrame:
    """Turns in order (``place``), each with its first ``fault``, if any.

    Turns are ordered by turn (nulls first), then role and text. Blank turns have no visible
    character, duplicates repeat role and text of an earlier turn, and truncated ones do not end
    in a full stop, exclamation or question mark. A null role or text counts as one space.
    """
    spaced = lambda name: F.coalesce(F.col(name).cast("string"), F.lit(" ")).alias(name)
    turns = plain(conversations, "conv_id", "turn", "role", "text").select("conv_id", "turn", spaced("role"), spaced("text"))
    # Numbers part equal rows, however many there are, so that ordering can deal them out.
    numbered = stored(turns.withColumn("number", F.monotonically_increasing_id()), "turns")
    order = [F.col(c).asc_nulls_first() for c in ("conv_id", "turn", "role", "text", "number")]
    sorted_turns = stored(numbered.orderBy(*order).withColumn("place", F.monotonically_increasing_id()).drop("number"), "sorted-turns")
    visible = F.rtrim(F.translate("text", "\t\n\x0b\f\r", "     "))
    first = sorted_turns.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("place").alias("place"))
    known = sorted_turns.join(first.select("place", F.lit(True).alias("first")), "place", "left")
    fault = (
        F.when(visible == "", BLANK_TURN)
        .when(F.col("first").isNull(), DUPLICATE_TURN)
        .when(~F.substring(visible, -1, 1).isin(".", "!", "?"), TRUNCATED_TURN)
    )
    return known.select("conv_id", "turn", "role", "text", "place", fault.alias("fault"))


def _illegal_inside(initials: Column) -> Column:
    pairs = F.transform(F.sequence(F.lit(1), F.length(initials)), lambda k: F.substring(initials, k, F.lit(2)))
    return F.size(F.filter(pairs, lambda p: (F.length(p) == 2) & ~p.isin(*LEGAL_PAIRS)))


def repair(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Edits that make conversations sound, and one row of costs per conversation.

    ``turns`` comes from ``with_faults``. Edits are ``(conv_id, start, step, edit, role, text)``
    in the order of ``start`` and ``step``; ``edit`` is Keep, Rerole, Delete or Insert by its
    initial, and role and text are those afterwards. Inserted turns are empty. The second result is
    ``(conv_id, cost, illegal)``, where ``illegal`` counts neighbours that may not follow each other.
    """
    state = F.when(F.col("fault").isin(BLANK_TURN, DUPLICATE_TURN), "x").when(F.col("fault").isNotNull(), "t").otherwise("k")
    initial = F.substring("role", 1, 1)
    row = F.struct("place", F.when(initial.isin("s", "u", "a"), initial).otherwise("?").alias("i"), state.alias("s"), "role", "text")
    # Places count up within a file, so a block holds neighbours.
    blocks = turns.groupBy("conv_id", F.floor(F.col("place") / BLOCK_TURNS)).agg(F.array_sort(F.collect_list(row)).alias("rows"))
    blocks = blocks.select(
        "conv_id", F.col("rows")[0]["place"].alias("start"), "rows",
        F.array_join("rows.i", "").alias("initials"), F.array_join("rows.s", "").alias("states"),
    )
    blocks = stored(blocks.withColumn("paths", F.udf(block_paths, PATHS)("initials", "states")), "blocks")

    costs = F.transform("paths", lambda p: F.struct(p["entry"].alias("entry"), p["exit"].alias("exit"), p["cost"].alias("cost")))
    part = F.struct("start", "initials", _illegal_inside(F.col("initials")).alias("illegal"), costs.alias("paths"))
    chosen = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(part)).alias("blocks"))
    chosen = stored(chosen.select("conv_id", F.udf(choose, CHOICE)("blocks").alias("c")), "choices")

    steps = chosen.select(F.explode("c.steps").alias("s")).select("s.*")
    path = F.filter("paths", lambda p: (p["entry"] == F.col("entry")) & (p["exit"] == F.col("exit")))[0]["audit"]
    edits = F.udf(edit_roles, "array<struct<edit string, turn int, role string>>")
    taken = blocks.join(steps, "start").select(
        "conv_id", "start", "rows", F.posexplode(edits("initials", F.concat(path, "closing"), "entry")).alias("step", "e")
    )
    own = F.get("rows", F.col("e.turn"))
    done = taken.select(
        "conv_id", "start", "step", "e.edit",
        F.when(F.col("e.edit") != "D", F.coalesce("e.role", own["role"])).alias("role"),
        F.when(F.col("e.edit") != "D", F.coalesce(own["text"], F.lit(""))).alias("text"),
    )
    return done, chosen.select("conv_id", "c.cost", "c.illegal")


def audits(edits: DataFrame) -> DataFrame:
    """``(conv_id, audit, repaired_sha256)``: edit initials, and a digest of ``role:text`` lines.

    Edits are streamed in order, so memory holds one conversation's audit, never its texts.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, letters, lines, text = None, [], 0, hashlib.sha256()

        def row() -> pa.RecordBatch:
            columns = [pa.array([now], pa.int64()), pa.array(["".join(letters)]), pa.array([text.hexdigest()])]
            return pa.RecordBatch.from_arrays(columns, names=["conv_id", "audit", "repaired_sha256"])

        for batch in batches:
            for conv, letter, role, body in zip(*(c.to_pylist() for c in batch.columns)):
                if letters and conv != now:
                    yield row()
                    letters, lines, text = [], 0, hashlib.sha256()
                now = conv
                letters.append(letter)
                if letter != "D":
                    text.update(f"{chr(10) if lines else ''}{role}:{body}".encode())
                    lines += 1
        if letters:
            yield row()

    placed = edits.repartition("conv_id").sortWithinPartitions("conv_id", "start", "step")
    return placed.select(F.col("conv_id").cast("long"), "edit", "role", "text").mapInArrow(
        digest, "conv_id long, audit string, repaired_sha256 string"
    )


def repair_report(conversations: DataFrame, wanted: DataFrame) -> DataFrame:
    """Faults, cheapest repair and digest of the repaired text for every ``conv_id`` of ``wanted``.

    ``gaps`` counts turn numbers missing between a conversation's first and last. One without
    any turn has zeros and an empty audit. Rows without a ``conv_id`` form one conversation.
    Other columns of the input are ignored.
    """
    turns = stored(with_faults(conversations), "faulty-turns")
    edits, costs = repair(turns)
    fault = lambda name: F.count(F.when(F.col("fault") == name, 1)).alias(name)
    span = F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn")
    counts = turns.groupBy("conv_id").agg(span.alias("gaps"), *map(fault, (BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN)))
    out = plain(wanted, "conv_id").select(F.col("conv_id").cast("long")).distinct()
    for part in (counts, costs, audits(edits)):
        part = part.withColumnRenamed("conv_id", "other")
        out = out.join(part, F.col("conv_id").eqNullSafe(F.col("other")), "left").drop("other")
    number = lambda name: F.coalesce(F.col(name).cast("long"), F.lit(0).cast("long")).alias(name)
    return out.select(
        "conv_id", *map(number, ("gaps", BLANK_TURN, DUPLICATE_TURN, TRUNCATED_TURN, "illegal", "cost")),
        F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256"),
    )
