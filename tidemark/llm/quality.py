"""Quality rules whose cutoffs are certified on labelled documents.

A rule rejects documents in which some measure exceeds a cutoff. For every stratum and rule,
the strictest cutoff is taken whose false rejections among labelled good documents are few
enough: an exact binomial test must reject, at a level divided by the number of tests, that
the rule rejects more good documents than allowed. The allowed share is split among the
rules, so the bound also holds for all rules of a stratum together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.storage import stored
from tidemark.llm.texts import plain, text_of

BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Candidate cutoffs of each measure, fixed before any label is seen.
CUTOFFS = {
    "symbol_share": (0.02, 0.05, 0.1, 0.2, 0.3),
    "repeated_word_share": (0.02, 0.05, 0.1, 0.15),
    "repeated_line_share": (0.05, 0.1, 0.2, 0.3, 0.5),
    "mean_word_length": (8.0, 10.0, 12.0, 15.0, 20.0),
}


def text_statistics(documents: DataFrame, *others: str) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated word windows per document.

    A line is repeated if it has a word and equals an earlier line. A word is repeated if it
    lies in a window of five words that occurs twice or more in the text. A null text is empty.
    """
    words = F.regexp_extract_all("body", F.lit(WORD), F.lit(0))
    lines = F.filter(F.split("body", "\n"), lambda line: F.rlike(line, F.lit(WORD)))
    rows = plain(documents, "doc_id", "text", *others).withColumn("body", text_of()).withColumns({"words": words, "lines": lines})
    windows = F.when(F.size("words") > 5, F.transform(F.sequence(F.lit(1), F.size("words") - 4), window_hash)).otherwise(
        F.array().cast("array<bigint>")
    )
    rows = rows.withColumn("windows", windows)
    repeats = F.when(F.size(F.array_distinct("windows")) < F.size("windows"), repeated_words())
    return rows.select(
        "doc_id",
        *others,
        F.size("words").cast("long").alias("n_words"),
        F.length(F.regexp_replace("body", BLANKS, "")).cast("long").alias("word_chars"),
        (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size("lines").cast("long").alias("n_lines"),
        F.coalesce(repeats, F.lit(0)).cast("long").alias("n_repeat_words"),
    )


def window_hash(start: Column) -> Column:
    return F.xxhash64(F.slice("words", start, 5))


def repeated_words() -> Column:
    """Words under windows that occur more than once; windows are compared as text.

    Equal windows stand side by side once sorted. Each repeated window start then covers the
    words up to the next such start, five at most.
    """
    placed = F.array_sort(
        F.transform(
            F.sequence(F.lit(1), F.size("words") - 4),
            lambda i: F.struct(F.array_join(F.slice("words", i, 5), " ").alias("text"), i.alias("start")),
        )
    )
    same = F.zip_with(
        placed, F.slice(placed, 2, F.size("words")), lambda a, b: F.when(a["text"] == b["text"], F.array(a["start"], b["start"]))
    )
    starts = F.array_sort(F.array_distinct(F.flatten(F.array_compact(same))))
    covered = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("words"), F.lit(0).alias("end")),
        lambda s, at: F.struct(
            (s["words"] + at + 5 - F.greatest(at, s["end"])).alias("words"), (at + 5).alias("end")
        ),
    )
    return covered["words"]


def measures() -> dict[str, Column]:
    """The value that each rule compares with its cutoff."""
    per = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return {
        "symbol_share": per("n_symbols", "word_chars"),
        "repeated_word_share": per("n_repeat_words", "n_words"),
        "repeated_line_share": per("n_dup_lines", "n_lines"),
        "mean_word_length": per("word_chars", "n_words"),
    }


def binomial_tail(failures: Column, trials: Column, share: float) -> Column:
    """The chance of at most ``failures`` among ``trials`` with the given share, summed exactly.

    Terms are kept as logarithms, since the first ones vanish for many trials.
    """
    odds = F.log(F.lit(share / (1 - share)))
    first = trials * F.log(F.lit(1 - share))
    summed = F.aggregate(
        F.when(failures > 0, F.sequence(F.lit(1), failures.cast("int"))).otherwise(F.array().cast("array<int>")),
        F.struct(first.cast("double").alias("term"), first.cast("double").alias("total")),
        lambda s, i: add_term(s, s["term"] + F.log((trials - i + 1) / i) + odds),
    )
    return F.exp(summed["total"])


def add_term(state: Column, term: Column) -> Column:
    top = F.greatest(state["total"], term)
    total = top + F.log(F.exp(state["total"] - top) + F.exp(term - top))
    return F.struct(term.alias("term"), total.alias("total"))


def certified_cutoffs(
    good: DataFrame,
    stratum: str,
    cutoffs: Mapping[str, Sequence[float]] = CUTOFFS,
    allowed_share: float = 0.02,
    error: float = 0.05,
) -> DataFrame:
    """``(stratum, rule, cutoff)`` for every rule with a certified cutoff in a stratum.

    ``good`` has the text statistics of labelled good documents. The cutoffs of a rule are tested
    from the loosest to the strictest, up to the first that fails, which needs no correction for
    their number. All strata and rules are corrected for (Bonferroni), so all results hold
    together with probability ``1 - error``. A stratum with too few labels for a rule gets no
    cutoff for it.
    """
    tests = F.explode(
        F.array(
            *(
                F.struct(F.lit(rule).alias("rule"), F.lit(c).alias("cutoff"), (measures()[rule] > c).cast("long").alias("rejected"))
                for rule, values in cutoffs.items()
                for c in values
            )
        )
    )
    counted = (
        good.select(F.col(stratum).alias("stratum"), tests.alias("t"))
        .groupBy("stratum", "t.rule", "t.cutoff")
        .agg(F.count("*").alias("docs"), F.sum("t.rejected").alias("rejected"))
    )
    # One row per stratum, rule and cutoff: few enough for a single window.
    in_turn = Window.partitionBy("stratum", "rule").orderBy(F.desc("cutoff"))
    counted = counted.withColumn("turn", F.row_number().over(in_turn))
    counted = counted.withColumn("tests", F.count(F.when(F.col("turn") == 1, 1)).over(Window.partitionBy()))
    per_rule = allowed_share / len(cutoffs)
    tail = F.when(F.col("rejected") <= per_rule * F.col("docs"), binomial_tail(F.col("rejected"), F.col("docs"), per_rule))
    certain = F.coalesce(tail <= error / F.col("tests"), F.lit(False))
    passed = counted.withColumn("certain", certain).withColumn("so_far", F.min("certain").over(in_turn)).where("so_far")
    return passed.groupBy("stratum", "rule").agg(F.min("cutoff").alias("cutoff"))


def judged(documents: DataFrame, labels: DataFrame, stratum: str = "lang", **limits: float) -> DataFrame:
    """Text statistics of each document, whether basic rules reject it, and the verdict.

    Basic rules reject fewer than 10 words and over 20 % repeated words. The certified rules
    decide on the rest. ``labels`` has doc_id and quality (1: good); nulls are no label, and a
    document with several labels is good if one says so. Rows without a stratum form their own.
    """
    # Texts are measured once and never shuffled; the cutoffs and the verdicts both read the counts.
    counted = stored(text_statistics(documents, stratum), "text-statistics")
    good = plain(labels, "doc_id", "quality").where("quality = 1").select("doc_id").distinct()
    labelled = counted.join(good, "doc_id", "left_semi")
    rules = certified_cutoffs(labelled, stratum, **limits).groupBy("stratum").agg(
        F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")
    )
    rules = rules.withColumnRenamed("stratum", "its_stratum")
    rejected = [F.coalesce(value > F.col("cutoffs")[rule], F.lit(False)) for rule, value in measures().items()]
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return counted.join(rules, F.col(stratum).eqNullSafe(F.col("its_stratum")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        failed.alias("base_failed"),
        (~failed & ~F.greatest(*rejected)).alias("kept"),
    )
