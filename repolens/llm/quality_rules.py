"""Quality rules whose cutoffs carry a guarantee on how many good texts they reject.

A rule rejects a text when a measure such as the share of symbols lies above a
cutoff. Cutoffs come from labelled documents, separately in each stratum (by
default a language): the strictest one is taken for which an exact binomial
test shows that no more than an allowed share of good documents is rejected.
The allowed share is divided among the rules, and the error of the tests among
all rules and strata. Cutoffs of one rule are tested from the loosest to the
strictest until one fails, which needs no further correction. A stratum with too
few labelled documents to prove anything gets no cutoff and loses none.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import stored

SPACE = r"[\x20\x09-\x0D]+"
BLANKS = " \t\n\x0b\f\r"
WINDOW = 5  # words
MIN_WORDS = 10
MAX_REPEATED = 20  # percent of the words, in windows that occur twice or more
FALSE_REJECTION = 0.03  # of good documents, by all rules of a stratum together
ERROR = 0.05  # chance that any cutoff breaks its bound


def measure(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with the measures of column ``text_col`` over the whole text.

    Adds n_words, word_chars (their code points), n_symbols, n_capitals,
    n_dup_lines (lines with a word that equal an earlier line) and
    n_repeat_words (words in five-word windows that occur twice or more). A null
    or blank text has zeros. Windows are compared by 64-bit hashes.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")

    def without(pattern: str) -> Column:
        return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))

    trimmed = F.btrim(text, F.lit(BLANKS))
    words = docs.withColumns({
        "words_": F.when(trimmed != "", F.split(trimmed, SPACE)).otherwise(F.array()),
        "lines_": lines,
        "word_chars": F.length(F.regexp_replace(text, SPACE, "")).cast("long"),
        "n_symbols": (F.length(text) - F.length(F.translate(text, "#*$%&|<>", ""))).cast("long"),
        "n_capitals": without(r"\p{Lu}").cast("long")})
    at = ", ".join(f"words_[i + {k}]" for k in range(WINDOW))
    windows = words.withColumn("windows_", F.expr(
        f"if(size(words_) > {WINDOW}, "
        f"transform(sequence(0, size(words_) - {WINDOW}), i -> xxhash64({at})), array())"))
    # Only texts with a repeated window are sorted by window.
    ordered = windows.withColumn("sorted_", F.expr("""
        if(size(array_distinct(windows_)) < size(windows_),
           sort_array(transform(windows_, (h, i) -> named_struct('h', h, 'i', i))), null)"""))
    repeated = ordered.withColumn("repeated_", F.expr("""
        sort_array(transform(
          filter(sorted_, (x, k) -> x.h <=> get(sorted_, k - 1).h or x.h <=> get(sorted_, k + 1).h),
          x -> x.i))"""))
    return repeated.withColumns({
        "n_words": F.size("words_").cast("long"),
        "n_dup_lines": (F.size("lines_") - F.size(F.array_distinct("lines_"))).cast("long"),
        "n_repeat_words": F.coalesce(F.expr(f"""
            aggregate(repeated_, named_struct('n', 0L, 'end', 0),
              (s, i) -> named_struct('n', s.n + i + {WINDOW} - greatest(i, s.end),
                                     'end', i + {WINDOW}), s -> s.n)"""), F.lit(0)),
    }).drop("words_", "lines_", "windows_", "sorted_", "repeated_")


def _log_factorial(n: Column) -> Column:
    """ln(n!), by Stirling's series from 21, where it is exact to double precision."""
    n = n.cast("double")
    series = ((n + 0.5) * F.log(n) - n + 0.5 * math.log(2 * math.pi)
              + 1 / (12 * n) - 1 / (360 * n ** 3) + 1 / (1260 * n ** 5))
    return F.when(n <= 20, F.log(F.factorial(F.least(n, F.lit(20)).cast("int")))).otherwise(series)


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """The chance of at most ``k`` hits in ``n`` trials of chance ``p``.

    Exact to double precision for k below n * p; 1 from there on, where a bound
    could not hold anyway. Terms shrink as they leave the mean, and those more
    than 12 standard deviations out no longer count.
    """
    k, n = k.cast("double"), n.cast("double")
    first = F.exp(_log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
                  + k * math.log(p) + (n - k) * math.log1p(-p))
    terms = F.sequence(F.lit(0), F.least(k, F.ceil(F.sqrt(n) * 12 + 50)).cast("int"))
    zero = F.struct(F.lit(0.0).alias("sum"), F.lit(1.0).alias("term"))
    total = F.aggregate(terms, zero, lambda s, j: F.struct(
        (s["sum"] + s["term"]).alias("sum"),
        (s["term"] * (k - j) * (1 - p) / ((n - k + j + 1) * p)).alias("term")), lambda s: s["sum"])
    return F.when(k < n * p, F.least(first * total, F.lit(1.0))).otherwise(F.lit(1.0))


def signals() -> dict[str, tuple[Column, list[float]]]:
    """For each rule its measure and the cutoffs to try, from the loosest to the strictest."""
    return {
        "symbols": (F.col("n_symbols") / F.col("n_words"), [2.0, 1.0, 0.5, 0.3, 0.2, 0.1, 0.05]),
        "capitals": (F.col("n_capitals") / F.col("word_chars"), [0.9, 0.7, 0.5, 0.4, 0.3, 0.2]),
        "repeats": (F.col("n_repeat_words") / F.col("n_words"), [0.19, 0.15, 0.1, 0.05, 0.02]),
        "repeated_lines": (F.col("n_dup_lines") / F.col("n_words"), [0.2, 0.1, 0.05, 0.02]),
    }


def fit_cutoffs(measured: DataFrame, labels: DataFrame, stratum_col: str = "lang",
                false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """The cutoff of each rule and stratum that has one: stratum, rule, cutoff.

    ``measured`` has doc_id, the stratum and the measures; ``labels`` has
    doc_id and quality (1 for good). Documents that fail the base rules and
    labels that are null take no part. A null stratum is one of its own.
    """
    rules = signals()
    good = (measured.where("n_words > 0 and not base_failed")
            .join(labels.where("quality = 1").select("doc_id").distinct(), "doc_id")
            .select(F.col(stratum_col).alias("stratum"),
                    *[value.alias(rule) for rule, (value, _) in rules.items()]))
    # One row per stratum, rule and cutoff, with counts made before any shuffle.
    counts = good.groupBy("stratum").agg(F.count("*").alias("n"), *[
        F.count_if(F.col(rule) > cut).alias(f"{rule}_{i}")
        for rule, (_, cuts) in rules.items() for i, cut in enumerate(cuts)])
    tests = stored(counts.select("stratum", "n", F.explode(F.array(*[
        F.struct(F.lit(rule).alias("rule"), F.lit(i).alias("step"), F.lit(cut).alias("cutoff"),
                 F.col(f"{rule}_{i}").alias("rejected"))
        for rule, (_, cuts) in rules.items() for i, cut in enumerate(cuts)])).alias("t")
    ).select("stratum", "n", "t.*"), "quality-tests")
    strata = tests.select(F.struct("stratum").alias("s")).groupBy().agg(
        F.count_distinct("s").alias("strata"))
    chance = binomial_tail(F.col("rejected"), F.col("n"), false_rejection / len(rules))
    failed = F.when(chance > error / (len(rules) * F.col("strata")), F.col("step"))
    return (tests.join(strata, F.lit(True)).withColumn("failed", failed)
            .groupBy("stratum", "rule").agg(F.min("failed").alias("failed"), F.collect_list(
                F.struct("step", "cutoff")).alias("cutoffs"))
            .select("stratum", "rule", F.array_max(F.expr(
                "filter(cutoffs, c -> failed is null or c.step < failed)"))["cutoff"]
                .alias("cutoff"))
            .where("cutoff is not null"))


def judge(docs: DataFrame, labels: DataFrame, text_col: str = "text", stratum_col: str = "lang",
          false_rejection: float = FALSE_REJECTION, error: float = ERROR) -> DataFrame:
    """Every document with its measures and whether the rules keep it.

    Returns doc_id, the stratum, the measures, base_failed (fewer than
    MIN_WORDS words, or over MAX_REPEATED percent of them repeated), failed_rules
    and kept. A null text has no words and fails. Repeated rows are judged alike;
    an empty table gives an empty table; documents without a label are judged by
    the cutoffs of their stratum, and labels of unknown documents are ignored.
    """
    measured = measure(docs.select("doc_id", F.col(text_col).alias("text"),
                                   F.col(stratum_col).alias("stratum")), "text").drop("text")
    measured = stored(measured.withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))), "quality-measures")
    cutoffs = (fit_cutoffs(measured, labels, "stratum", false_rejection, error)
               .groupBy(F.col("stratum").alias("of"))
               .agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("cutoffs")))
    broken = F.array_compact(F.array(*[
        F.when(value > F.col("cutoffs")[rule], F.lit(rule))
        for rule, (value, _) in signals().items()]))
    return (measured.join(stored(cutoffs, "quality-cutoffs"),
                          F.col("stratum").eqNullSafe(F.col("of")), "left")
            .withColumn("failed_rules", F.when(F.col("cutoffs").isNull() | (F.col("n_words") == 0),
                                               F.array().cast("array<string>")).otherwise(broken))
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0))
            .drop("of", "cutoffs"))
