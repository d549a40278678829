"""Quality rules whose cutoffs carry a guarantee.

Each rule measures one sign of poor text.  Documents labelled good are the holdout: for a candidate
cutoff, the number of good documents that the rules would reject together is binomial, and an exact
bound tells whether their true rate of false rejection can exceed the limit.  In every stratum cutoffs
are tested from the loosest to stricter ones until one fails; the last that passes is taken.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipwatch.llm.text import indices, words
from clipwatch.session import reliable_checkpoint

SYMBOLS = r"[#*$%&|<>]"
#: Measures, each a rate between 0 and 1 that rises as text gets worse.
RULES = ("symbol_rate", "capital_rate", "exclamation_rate", "repeat_rate", "dup_line_rate")
#: Candidate cutoffs are 1/CUTOFFS, 2/CUTOFFS, ... 1; a document with any rate at or above is rejected.
CUTOFFS = 50
#: Terms of a binomial tail that are summed: this many, and so many standard deviations.
TAIL_TERMS, TAIL_DEVIATIONS = 60, 12


def _repeat_words(word_array: Column) -> Column:
    """Words inside 3-word windows that occur at least twice."""
    windows = F.transform(
        indices(F.size(word_array) - 2),
        lambda i: F.struct(
            F.xxhash64(F.get(word_array, i), F.get(word_array, i + 1), F.get(word_array, i + 2)).alias("hash"),
            i.alias("at"),
        ),
    )
    return windows


def text_measures(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts for each whole text: ``doc_id``, ``stratum``, ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines``, ``n_repeat_words``, ``n_lines``, ``n_capitals`` and ``n_exclamations``.

    ``n_dup_lines`` counts lines with a word that equal an earlier line; ``n_repeat_words`` the words
    inside 3-word windows found at least twice in the text.  Null and empty texts count zero.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    split = docs.select("doc_id", F.col(stratum).alias("stratum"), text.alias("_text"), words(text).alias("_words"))
    lines = F.filter(F.split("_text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = split.select(
        "doc_id",
        "stratum",
        F.size("_words").cast("long").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        F.regexp_count("_text", F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.regexp_count("_text", F.lit(r"\p{Lu}")).cast("long").alias("n_capitals"),
        F.regexp_count("_text", F.lit("!")).cast("long").alias("n_exclamations"),
        lines.alias("_lines"),
        _repeat_words(F.col("_words")).alias("_windows"),
    )
    # Sorted by hash, equal windows are neighbours.
    ordered = hashed.withColumn("_windows", F.sort_array("_windows"))
    same = lambda i, j: F.get("_windows", i).hash == F.get("_windows", j).hash
    repeated = F.filter(
        indices(F.size("_windows")),
        lambda i: F.coalesce(same(i, i - 1), F.lit(False)) | F.coalesce(same(i, i + 1), F.lit(False)),
    )
    starts = F.transform(repeated, lambda i: F.get("_windows", i).at)
    covered = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
    return ordered.select(
        "doc_id",
        "stratum",
        "n_words",
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.array_distinct(covered)).cast("long").alias("n_repeat_words"),
        F.size("_lines").cast("long").alias("n_lines"),
        "n_capitals",
        "n_exclamations",
    )


def _rate(part: str, whole: str) -> Column:
    return F.coalesce(F.least(F.lit(1.0), F.try_divide(F.col(part), F.col(whole))), F.lit(0.0))


def rule_rates() -> Column:
    """The measures of ``RULES`` as an array of structs ``rule``, ``rate``."""
    rates = {
        "symbol_rate": _rate("n_symbols", "n_words"),
        "capital_rate": _rate("n_capitals", "word_chars"),
        "exclamation_rate": _rate("n_exclamations", "n_words"),
        "repeat_rate": _rate("n_repeat_words", "n_words"),
        "dup_line_rate": _rate("n_dup_lines", "n_lines"),
    }
    return F.array(*(F.struct(F.lit(r).alias("rule"), rates[r].alias("rate")) for r in RULES))


def _log_factorial(n: Column) -> Column:
    """Natural logarithm of n!, by Stirling's series at n + 10 (error below 1e-12)."""
    x = n + 11.0
    series = 1 / (12 * x) - 1 / (360 * F.pow(x, F.lit(3))) + 1 / (1260 * F.pow(x, F.lit(5)))
    log_gamma = (x - 0.5) * F.log(x) - x + 0.918938533204672742 + series
    lowered = [F.log(n + float(i)) for i in range(1, 11)]
    return log_gamma - sum(lowered[1:], lowered[0])


def binomial_tail(k: Column, n: Column, p: float) -> Column:
    """P(X <= k) for X binomial(n, p) and k <= n * p; 1 for larger k, where no bound is sought.

    The terms fall from k downwards, so those that are left out do not change the sum.
    """
    top = _log_factorial(n) - _log_factorial(k) - _log_factorial(n - k)
    first = F.exp(top + k * F.log(F.lit(p)) + (n - k) * F.log(F.lit(1 - p)))
    terms = F.least(k, F.ceil(TAIL_TERMS + TAIL_DEVIATIONS * F.sqrt(n * p))).cast("int")
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"))

    def add(acc: Column, i: Column) -> Column:
        term = acc.term * (k - i) * (1 - p) / ((n - k + i + 1) * p)
        return F.struct(term.alias("term"), (acc.sum + term).alias("sum"))

    return F.when(k <= n * p, first * F.aggregate(indices(terms), start, add, lambda acc: acc.sum)).otherwise(1.0)


def certified_cutoffs(
    measures: DataFrame, labels: DataFrame, false_rejection: float = 0.02, error: float = 0.05
) -> DataFrame:
    """The strictest safe cutoff of the rules in each stratum: ``stratum``, ``rule``, ``cutoff``.

    ``measures`` comes from :func:`text_measures`, ``labels`` has ``doc_id`` and ``quality`` (1: good).
    With probability 1 - ``error``, in every stratum at once, all rules together reject at most the
    share ``false_rejection`` of good documents.  All rules of a stratum have one cutoff.  A stricter
    one rejects all that a looser one does, so the tests form a fixed sequence that ends with the first
    failure, and ``error`` is divided by the number of strata only.  Rows that repeat an ID are one trial,
    judged by the worst of them, as copies say nothing new about other documents.  A stratum without a safe cutoff,
    as where good documents with labels are few, has no rows, and its rules reject nothing.
    """
    good = labels.where("quality = 1").select(F.col("doc_id").alias("_good")).distinct()
    worst = F.array_max(F.transform(rule_rates(), lambda r: r.rate))
    trials = (
        measures.join(good, F.col("doc_id") == F.col("_good"))
        .groupBy("stratum", "_good")
        .agg(F.max(F.floor(worst * CUTOFFS + 1e-9)).alias("_step"))
    )
    counts = trials.groupBy("stratum", "_step").agg(F.count("*").alias("_count"))
    everyone = counts.groupBy("stratum").agg(
        F.sum("_count").alias("_good"), F.collect_list(F.struct("_step", "_count")).alias("_steps")
    )
    at_or_above = F.aggregate(
        F.filter("_steps", lambda s: s["_step"] >= F.col("_cutoff")), F.lit(0).cast("long"), lambda a, s: a + s["_count"]
    )
    return (
        everyone.withColumn("_strata", F.count("*").over(Window.partitionBy()))
        .withColumn("_cutoff", F.explode(F.sequence(F.lit(1), F.lit(CUTOFFS))))
        .withColumn("_rejected", at_or_above)
        # The tail grows with the rejected, so the least cutoff that passes is the last before a failure.
        .where(binomial_tail(F.col("_rejected"), F.col("_good"), false_rejection) <= error / F.col("_strata"))
        .groupBy("stratum")
        .agg((F.min("_cutoff") / CUTOFFS).alias("cutoff"))
        .select("stratum", F.explode(F.array(*map(F.lit, RULES))).alias("rule"), "cutoff")
    )


def judge_quality(docs: DataFrame, labels: DataFrame, stratum: str = "lang") -> DataFrame:
    """Counts and verdict for each document.

    Returns ``doc_id``, ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (under 50 words, or over half of them in repeated windows),
    ``kept`` and ``broken_rules``, the rules whose certified cutoff the text reaches.  A null stratum
    is a stratum of its own.  Rows are judged one by one, so repeated rows repeat their verdict.
    """
    measures = reliable_checkpoint(text_measures(docs, stratum))
    cutoffs = (
        certified_cutoffs(measures, labels)
        .groupBy(F.col("stratum").alias("_stratum"))
        .agg(F.collect_list(F.struct("rule", "cutoff")).alias("_cutoffs"))
    )
    reached = F.filter(
        rule_rates(),
        lambda r: F.exists("_cutoffs", lambda c: (c.rule == r.rule) & (r.rate + 1e-9 >= c.cutoff)),
    )
    broken = F.when(F.col("_cutoffs").isNotNull(), F.transform(reached, lambda r: r.rule))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measures.join(cutoffs, F.col("stratum").eqNullSafe(F.col("_stratum")), "left")
        .withColumn("base_failed", failed)
        .withColumn("broken_rules", F.coalesce(broken, F.array().cast("array<string>")))
        .withColumn("kept", ~F.col("base_failed") & (F.size("broken_rules") == 0))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "broken_rules"
        )
    )
