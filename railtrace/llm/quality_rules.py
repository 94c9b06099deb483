"""Quality rules whose cutoffs come with a guarantee against losing good documents.

A rule rejects a document when one of its signals passes that signal's cutoff.
Each stratum (language by default) gets one rule, chosen from documents labelled
good or bad. Half of the labels picks the cutoffs of all signals together. The
other half, the holdout, only certifies: an exact binomial test has to show that
the whole rule rejects at most a stated share of the good documents there. One
test is made per stratum, and the significance level is divided by their number
(Bonferroni), so that with the stated confidence every stratum keeps its promise.

Everything is DataFrame and SQL functions.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from railtrace.llm.texts import read_table

#: White space that separates words: space, tab, newline, vertical tab, form feed, carriage return.
SPACES = " \t\n\u000b\f\r"
SYMBOL = "[#*$%&|<>]"
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

#: Signals that grow as a text gets worse, as shares between 0 and 1.
SIGNALS = {
    "symbols": "try_divide(n_symbols, word_chars)",
    "repeated_lines": "try_divide(n_dup_lines, n_lines)",
    "repeated_words": "try_divide(n_repeat_words, n_words)",
}
#: Cutoffs that a rule can use for each signal.
CUTOFFS = [0.01, 0.02, 0.05, 0.1, 0.15, 0.2, 0.3, 0.4, 0.5, 0.7]


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _repeat_words(words: Column) -> Column:
    """Words inside three-word windows that occur at least twice in the text.

    Windows are hashed and sorted with their positions; a window is repeated
    when a neighbour in that order has its hash. Sorted again by position, each
    repeated window adds the words up to the next one, three at most.
    """
    n = F.size(words)
    windows = F.transform(
        F.sequence(F.lit(0), n - 3),
        lambda i: F.struct(
            F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")
        ),
    )
    repeated = _let(
        F.sort_array(windows),
        lambda s: F.transform(
            F.filter(
                s,
                lambda w, k: (F.get(s, k - 1)["h"] == w["h"]).eqNullSafe(True)
                | (F.get(s, k + 1)["h"] == w["h"]).eqNullSafe(True),
            ),
            lambda w: w["i"],
        ),
    )
    covered = _let(
        F.sort_array(repeated),
        lambda p: F.aggregate(
            F.transform(p, lambda at, k: F.least(F.lit(3), F.coalesce(F.get(p, k + 1) - at, F.lit(3)))),
            F.lit(0),
            lambda total, x: total + x,
        ),
    )
    return F.when(n >= 4, covered).otherwise(0)


def text_counts(text: Column) -> Column:
    """A struct of the counts that rules use; null texts count as empty.

    ``n_lines`` counts lines with a word; ``n_dup_lines`` those equal to an earlier one.
    """
    text = F.coalesce(text, F.lit(""))
    trimmed = F.btrim(text, F.lit(SPACES))
    words = F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike("[^ \\t-\\r]"))
    return _let(
        F.struct(words.alias("words"), lines.alias("lines"), F.array_join(words, "").alias("bare")),
        lambda t: F.struct(
            F.size(t["words"]).cast("long").alias("n_words"),
            F.length(t["bare"]).cast("long").alias("word_chars"),
            F.regexp_count(t["bare"], F.lit(SYMBOL)).cast("long").alias("n_symbols"),
            (F.size(t["lines"]) - F.size(F.array_distinct(t["lines"]))).cast("long").alias("n_dup_lines"),
            _repeat_words(t["words"]).cast("long").alias("n_repeat_words"),
            F.size(t["lines"]).cast("long").alias("n_lines"),
        ),
    )


def with_counts(docs: DataFrame, text: str, *kept: Column) -> DataFrame:
    """The columns ``kept`` and the counts of the column ``text``.

    The counts come out of a generator: a filter on plain expressions would be
    moved below them and count every text again for each column it names.
    """
    return docs.select(*kept, F.inline(F.array(text_counts(F.col(text)))))


def base_failed() -> Column:
    """Too short, or more than half of the words repeat."""
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _log_factorial(n: str) -> str:
    """log(n!) by Stirling's series from n + 8 downwards, exact to about 13 digits."""
    x = f"({n} + 9D)"
    series = f"({x} - 0.5D) * ln({x}) - {x} + 0.5D * ln(2D * pi()) + 1D / (12D * {x}) - 1D / (360D * power({x}, 3)) + 1D / (1260D * power({x}, 5))"
    return f"({series} - " + " - ".join(f"ln({n} + {k}D)" for k in range(1, 9)) + ")"


def binomial_tail(found: str, total: str, share: float) -> str:
    """SQL for the chance of at most ``found`` successes in ``total`` draws with chance ``share`` each.

    Terms are summed from the largest downwards until they no longer count, so
    the cost follows the standard deviation and not ``total``. Above the mean
    the answer is 1, which no test accepts.
    """
    f, n = f"CAST({found} AS DOUBLE)", f"CAST({total} AS DOUBLE)"
    top = (
        f"exp({_log_factorial(n)} - {_log_factorial(f)} - {_log_factorial(f'({n} - {f})')}"
        f" + {f} * ln({share}D) + ({n} - {f}) * ln(1D - {share}D))"
    )
    terms = f"CAST(least({found}, 40 + 12 * sqrt({n} * {share})) AS INT)"
    step = f"s.term * ({f} - j + 1D) / ({n} - {f} + j) * {(1 - share) / share}D"
    total_sum = (
        f"aggregate(sequence(0, {terms}), named_struct('term', 0D, 'sum', 0D),"
        f" (s, j) -> named_struct('term', IF(j = 0, {top}, {step}),"
        f" 'sum', s.sum + IF(j = 0, {top}, {step})), s -> s.sum)"
    )
    return f"CASE WHEN {f} >= {n} * {share} THEN 1D ELSE {total_sum} END"


def certified_cutoffs(
    counted: DataFrame,
    labels: DataFrame,
    stratum: str = "stratum",
    most_lost: float = 0.02,
    risk: float = 0.05,
    good_cost: float = 5.0,
) -> DataFrame:
    """The certified rule of each stratum: a cutoff for each signal, null where the rule does not use it.

    ``counted`` has ``doc_id``, the stratum and the counts; ``labels`` has
    ``doc_id`` and ``quality`` (1 good, 0 bad). Documents that the base rules
    reject are left out. With probability ``1 - risk`` no stratum loses more
    than ``most_lost`` of its good documents. The rule tested is the one with the
    most bad documents rejected, less ``good_cost`` for each good one, among those
    that would pass if the holdout lost the same share as the other half; the
    difference must be above zero. Strata without a certified rule have no row.
    """
    known = labels.where(F.col("quality").isin(0, 1)).select("doc_id", "quality").dropDuplicates(["doc_id"])
    grid = F.array(*[F.lit(c) for c in CUTOFFS])
    # How many cutoffs a value passes says which of them reject the document, so
    # documents can be counted by those numbers before rules are listed.
    passed = [F.size(F.filter(grid, lambda c: F.expr(e) > c)).alias(name) for name, e in SIGNALS.items()]
    tallies = ["good", "tuning_good", "tuning_bad"]
    kept = (
        counted.where(~base_failed())
        .select("doc_id", F.col(stratum).alias("stratum"), *passed)
        .join(known, "doc_id")
        .withColumn("holdout", F.xxhash64("doc_id") % 2 == 0)
        .groupBy("stratum", *SIGNALS)
        .agg(
            F.count_if(F.expr("holdout AND quality = 1")).alias("good"),
            F.count_if(F.expr("NOT holdout AND quality = 1")).alias("tuning_good"),
            F.count_if(F.expr("NOT holdout AND quality = 0")).alias("tuning_bad"),
        )
        .checkpoint()
    )
    totals = kept.groupBy(F.col("stratum").alias("of")).agg(*[F.sum(t).alias(f"all_{t}") for t in tallies])
    # With fewer good labels not even a single test without losses could pass.
    totals = totals.where(F.col("all_good") >= math.log(risk) / math.log(1 - most_lost)).checkpoint()
    level = risk / max(1, totals.count())
    # A rule is named by the rank of its cutoff for each signal; the last rank is
    # no cutoff. It keeps the documents that pass no more than that many cutoffs.
    for name in SIGNALS:
        ranks = F.explode(F.sequence(F.col(name), F.lit(len(CUTOFFS))))
        kept = kept.withColumn(name, ranks).groupBy("stratum", *SIGNALS).agg(*[F.sum(t).alias(t) for t in tallies])
    rules = kept.join(totals, F.col("stratum").eqNullSafe(F.col("of"))).select(
        "stratum",
        F.struct(*SIGNALS).alias("rule"),
        F.expr(" + ".join(SIGNALS)).alias("leniency"),
        "all_good",
        (F.col("all_good") - F.col("good")).alias("lost"),
        F.expr("ceil(all_good * try_divide(all_tuning_good - tuning_good, all_tuning_good))").alias("expected"),
        F.expr(f"all_tuning_bad - tuning_bad - {good_cost} * (all_tuning_good - tuning_good)").alias("benefit"),
    )
    chosen = (
        rules.where((F.col("benefit") > 0) & (F.expr(binomial_tail("expected", "all_good", most_lost)) <= level))
        .groupBy("stratum")
        .agg(F.max(F.struct("benefit", "leniency", "rule", "lost", "all_good")).alias("best"))
        .select("stratum", "best.*")
    )
    return chosen.where(F.expr(binomial_tail("lost", "all_good", most_lost)) <= level).select(
        "stratum", *[F.get(grid, F.col(f"rule.{name}")).alias(f"cut_{name}") for name in SIGNALS]
    )


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str = "stratum", most_strata: int = 10_000) -> DataFrame:
    """``counted`` with ``base_failed`` and ``kept``; strata without cutoffs follow the base rules only.

    The cutoffs are broadcast as long as there are at most ``most_strata`` of them.
    """
    cutoffs = cutoffs.withColumnRenamed("stratum", "_of").checkpoint()
    if cutoffs.count() <= most_strata:
        cutoffs = F.broadcast(cutoffs)
    joined = counted.join(cutoffs, F.col(stratum).eqNullSafe(F.col("_of")), "left")
    over = reduce(
        lambda a, b: a | b,
        [F.coalesce(F.expr(f"{e} > cut_{name}"), F.lit(False)) for name, e in SIGNALS.items()],
    )
    return (
        joined.withColumn("base_failed", base_failed())
        .withColumn("kept", ~F.col("base_failed") & ~over)
        .drop("_of", *[f"cut_{name}" for name in SIGNALS])
    )


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's counts, whether the base rules reject it, and whether it is kept.

    The counts are checkpointed: thresholds and verdicts both need them, and
    they are the costly part. Languages are the strata.
    """
    docs = read_table(spark, tables_dir, "documents")
    counted = with_counts(docs, "text", F.col("doc_id"), F.col("lang").alias("stratum")).checkpoint()
    cutoffs = certified_cutoffs(counted, read_table(spark, tables_dir, "labels"))
    return judge(counted, cutoffs).select("doc_id", *COUNTS, "base_failed", "kept", F.col("stratum").alias("lang"))
