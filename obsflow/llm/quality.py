"""Rejecting low-quality documents at cutoffs with a guaranteed share of false rejections.

Fixed base rules reject texts that are too short or repeat themselves.  Every other text gets a
severity: how far its worst measure (symbols, capitals, repeated words, repeated lines) lies beyond
a nominal level.  Documents labelled good or bad then decide, per stratum, how severe is too severe:
cutoffs are tried from lenient to strict, and each must pass an exact binomial test that its true
share of good documents rejected is below ``max_false_rejection``.  Testing in that fixed order and
dividing the error probability by the number of strata keeps the chance of any wrong guarantee below
``error``, whatever cutoff is then picked among those that passed.

Everything is DataFrame and SQL functions, so no text leaves the JVM.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from obsflow.llm.storage import BROADCAST_IDS, stored

#: Measure -> level at which it counts as severity 1.
NOMINAL_LEVELS = {"symbols": 0.05, "capitals": 0.4, "repeated_words": 0.15, "repeated_lines": 0.3}
#: Severities tried as cutoffs: 1/8 to 32 in steps of a quarter octave.
STEPS_PER_OCTAVE, LOWEST_STEP, HIGHEST_STEP = 4, -12, 20
WINDOW = 5


def _let(name: str, value: str, body: str) -> str:
    """SQL for ``body`` with ``name`` bound to ``value``, evaluated once wherever the result is used."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _repeated_words_sql() -> str:
    """Number of words lying in a window of WINDOW words that the array ``words`` holds twice or more.

    Only texts with a repeated window sort their windows: each hash gives its low part to the window's
    position, so plain longs sort and equal windows end up side by side.
    """
    gram = ", ".join(f"words[i + {k}]" for k in range(WINDOW))
    grams = f"transform(sequence(0, size(words) - {WINDOW}), i -> shiftright(xxhash64({gram}), 1))"
    placed = "array_sort(transform(grams, (h, i) -> h - pmod(h, size(grams)) + i))"
    high = "x - pmod(x, size(grams)) = placed[{0}] - pmod(placed[{0}], size(grams))"
    repeated = (f"(k > 0 and {high.format('greatest(k - 1, 0)')}) or "
                f"(k < size(grams) - 1 and {high.format('least(k + 1, size(grams) - 1)')})")
    starts = f"array_sort(filter(transform(placed, (x, k) -> if({repeated}, pmod(x, size(grams)), -1L)), i -> i >= 0))"
    covered = (f"aggregate({starts}, struct(-{WINDOW}L as last, 0L as n), "
               f"(a, i) -> struct(i as last, a.n + least({WINDOW}L, i - a.last) as n), a -> a.n)")
    return (f"if(size(words) < {WINDOW}, 0L, " + _let(
        "grams", grams, f"if(size(array_distinct(grams)) = size(grams), 0L, {_let('placed', placed, covered)})") + ")")


def text_counts(text: str = "text") -> Column:
    """Struct of counts over the whole text; a null text counts as empty.

    n_words, word_chars, n_symbols, n_capitals, n_lines (holding a word), n_dup_lines (equal to an
    earlier line) and n_repeat_words (words in windows of five found twice or more).
    """
    of_words = ("named_struct('n_words', cast(size(words) as long), "
                "'word_chars', cast(char_length(array_join(words, '')) as long), "
                f"'n_repeat_words', {_repeated_words_sql()})")
    of_lines = ("named_struct('n_lines', cast(size(lines) as long), "
                "'n_dup_lines', cast(size(lines) - size(array_distinct(lines)) as long))")
    of_marks = ("named_struct('n_symbols', cast(regexp_count(marks, '[#*$%&|<>]') as long), "
                "'n_capitals', cast(regexp_count(marks, '[^#*$%&|<>]') as long))")
    counts = (
        "named_struct('words', " + _let("words", r"array_remove(split(body, '[\\x20\\x09-\\x0D]+'), '')", of_words)
        + ", 'lines', " + _let("lines", r"filter(split(body, '\n'), l -> l rlike '[^\\x20\\x09-\\x0D]')", of_lines)
        + ", 'marks', " + _let("marks", r"regexp_replace(body, '[^#*$%&|<>\\p{Lu}]+', '')", of_marks) + ")")
    quoted = "`" + text.replace("`", "``") + "`"
    return F.expr(_let("body", f"coalesce({quoted}, '')", counts))


def severity(counts: Column) -> Column:
    """How many times its nominal level the worst measure of a text reaches; 0 for an empty text."""
    share = {"symbols": (counts.marks.n_symbols, counts.words.word_chars),
             "capitals": (counts.marks.n_capitals, counts.words.word_chars),
             "repeated_words": (counts.words.n_repeat_words, counts.words.n_words),
             "repeated_lines": (counts.lines.n_dup_lines, counts.lines.n_lines)}
    return F.greatest(*(F.coalesce(F.try_divide(part, whole) / F.lit(NOMINAL_LEVELS[name]), F.lit(0.0))
                        for name, (part, whole) in share.items()))


def fails_base_rules(counts: Column) -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (counts.words.n_words < 10) | (100 * counts.words.n_repeat_words > 20 * counts.words.n_words)


def _log_gamma(x: Column) -> Column:
    """Stirling's series at x + 8, brought back to x by the recurrence; x >= 1."""
    z = x + 8
    product = x
    for k in range(1, 8):
        product = product * (x + k)
    return ((z - 0.5) * F.log(z) - z + 0.5 * math.log(2 * math.pi) + 1 / (12 * z) - 1 / (360 * z * z * z)
            + 1 / (1260 * z * z * z * z * z) - F.log(product))


def binomial_tail(k: Column, n: Column, p: float, terms: int = 2000) -> Column:
    """P(X <= k) for X ~ Binomial(n, p), exact for k up to ``terms`` and never too small beyond.

    Terms are summed from k downwards.  Below the mean their ratio only falls, so a geometric series
    bounds what is left after ``terms``.  At or above the mean the answer is given as 1.
    """
    n, k = n.cast("double"), k.cast("double")
    top = F.exp(_log_gamma(n + 1) - _log_gamma(k + 1) - _log_gamma(n - k + 1)
                + k * math.log(p) + (n - k) * math.log1p(-p))

    def down(state: Column, i: Column) -> Column:
        j = F.greatest(k - i + 1, F.lit(0.0))
        ratio = j * (1 - p) / ((n - j + 1) * p)
        term = state.term * ratio
        return F.struct(term.alias("term"), (state.sum + term).alias("sum"), ratio.alias("ratio"))

    steps = F.sequence(F.lit(1), F.least(F.greatest(k, F.lit(1.0)), F.lit(float(terms))).cast("int"))
    start = F.struct(F.lit(1.0).alias("term"), F.lit(1.0).alias("sum"), F.lit(0.0).alias("ratio"))
    total = F.aggregate(steps, start, down, lambda s: s.sum + F.when(
        k > terms, s.term * s.ratio / (1 - s.ratio)).otherwise(0.0))
    return F.when(k >= n * p, 1.0).otherwise(F.least(top * total, F.lit(1.0)))


def _step(score: Column) -> Column:
    """The strictest cutoff that a severity exceeds, as a step of the fixed grid."""
    at = F.floor(F.log2(F.greatest(score, F.lit(1e-9))) * STEPS_PER_OCTAVE)
    return F.least(F.greatest(at, F.lit(LOWEST_STEP - 1)), F.lit(HIGHEST_STEP)).cast("int")


def certified_cutoffs(labelled: DataFrame, max_false_rejection: float = 0.05, error: float = 0.05) -> DataFrame:
    """One cutoff per stratum from ``labelled`` (stratum, score, good): rows (stratum, cutoff_step).

    A step is certified when it and all more lenient steps pass the binomial test at ``error`` divided
    by the number of strata.  Of the certified steps the one that best separates bad from good
    documents is taken, the more lenient one on ties.  Strata where nothing passes, or where no bad
    document is caught, get no row: nothing is rejected there.
    """
    strict = Window.partitionBy("stratum").orderBy(F.desc("step")).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("stratum")
    counted = (labelled.where("good is not null and score is not null").groupBy("stratum", _step(F.col("score")).alias("step"))
               .agg(F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad"))
               .withColumn("number", F.dense_rank().over(Window.partitionBy(F.lit(0)).orderBy("stratum"))))
    # A few dozen counts per stratum are all that is left here, so one task may number the strata.
    numbered = counted.withColumn("n_strata", F.max("number").over(Window.partitionBy(F.lit(0))))
    tested = (numbered.withColumns({
        "good_out": F.sum("good").over(strict), "bad_out": F.sum("bad").over(strict),
        "n_good": F.sum("good").over(whole), "n_bad": F.sum("bad").over(whole)})
        .where(F.col("step") >= LOWEST_STEP)
        .withColumn("passes", binomial_tail(F.col("good_out"), F.col("n_good"), max_false_rejection)
                    <= F.lit(error) / F.col("n_strata"))
        .withColumn("certified", F.min("passes").over(strict))
        .withColumn("gain", F.col("bad_out") / F.col("n_bad") - F.col("good_out") / F.col("n_good")))
    return (tested.where("certified and gain > 0").groupBy("stratum")
            .agg(F.max(F.struct("gain", "step")).getField("step").alias("cutoff_step")))


def judge(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text", stratum: str = "lang",
          max_false_rejection: float = 0.05, error: float = 0.05, store=None) -> DataFrame:
    """Every row of ``docs`` as ``row``, with its ``counts``, ``base_failed`` and ``kept``.

    ``labels`` holds the id column and ``quality`` (1 good, 0 bad, null ignored); labels that
    contradict each other for one id count as good if any says so.  A null text is empty and fails
    the base rules; a null stratum is a stratum of its own.  ``store`` may write the counted rows and
    return them read back, so that texts are counted once; without it they are counted once for the
    cutoffs and once for the result.  Repeated rows and extra columns are returned as they come.
    """
    name = F.coalesce(F.col(f"row.`{stratum}`").cast("string"), F.lit(""))
    counts = text_counts(text)
    if store is None:
        # No filter on counts is moved below an explode, where it would count every text again.
        counts = F.explode(F.array(counts))
    counted = docs.select(F.struct("*").alias("row"), counts.alias("counts")).select("row", "counts", name.alias("stratum"))
    if store is not None:
        counted = store(counted)
    good = (labels.where("quality is not null").groupBy(F.col(doc_id).alias("labelled_id"))
            .agg((F.max("quality") > 0).alias("good")))
    scored = counted
    if store is None and good.count() <= BROADCAST_IDS:
        # Only texts with a label are counted for the cutoffs.
        scored = counted.join(F.broadcast(good.select("labelled_id")), F.col(f"row.`{doc_id}`") == F.col("labelled_id"), "left_semi")
    scored = scored.select("stratum", F.col(f"row.`{doc_id}`").alias("id"), "counts")
    labelled = (scored.join(good, F.col("id") == F.col("labelled_id"))
                .where(~fails_base_rules(F.col("counts"))).select("stratum", severity(F.col("counts")).alias("score"), "good"))
    # Read back from a file, the cutoffs have a known size: Spark sends few of them to the documents
    # instead of shuffling documents by stratum.
    cutoffs = stored(certified_cutoffs(labelled, max_false_rejection, error), "cutoffs").withColumnRenamed("stratum", "of_stratum")
    failed = fails_base_rules(F.col("counts"))
    above = F.coalesce(_step(severity(F.col("counts"))) >= F.col("cutoff_step"), F.lit(False))
    return (counted.join(cutoffs, F.col("stratum") == F.col("of_stratum"), "left")
            .select("row", "counts", failed.alias("base_failed"), (~failed & ~above).alias("kept")))


def keep_good(docs: DataFrame, labels: DataFrame, **options) -> DataFrame:
    """The rows of ``docs`` that ``judge`` keeps, with their own columns."""
    return judge(docs, labels, **options).where("kept").select("row.*")
