"""Document quality: fixed base rules and cutoffs whose false rejections are bounded.

Each rule compares one ratio of a document with a cutoff. Cutoffs are chosen
per stratum on labelled documents, from a fixed sequence of ever stricter
steps: a step is admissible if an exact binomial test shows that all its rules
together reject fewer than an agreed share of good documents. As the sequence
ends with the first step that fails, the test level is divided by the number
of strata only. Everything is a Spark expression.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.llm.text import read
from plinth.session import checkpoint_dir

#: Largest share of a stratum's good documents that all rules together may reject.
RISK = 0.02
#: Chance that any of the bounds fails.
LEVEL = 0.05
#: Steps of every rule: cutoffs just below these quantiles of the bad documents that pass the base rules.
STEPS = [0.98, 0.95, 0.9, 0.8, 0.7, 0.6, 0.5, 0.4, 0.3, 0.2, 0.1, 0.05, 0.02, 0.0]
#: Stricter cutoffs must reject so many more bad documents for each good one that they reject.
WORTH = 10

SPACE = r"[\x20\x09-\x0D]+"
BASE_FAILED = "(n_words < 50 or 100 * n_repeat_words > 50 * n_words)"
#: The rules enter the sequence in this order.
RULES = {
    "symbols": "n_symbols / greatest(1, word_chars)",
    "long_words": "word_chars / greatest(1, n_words)",
    "repeats": "n_repeat_words / greatest(1, n_words)",
    "duplicate_lines": "n_dup_lines / greatest(1, n_lines)",
    "shortness": "1 / (1 + n_words)",
}


def features(documents: DataFrame, key: str = "doc_id", keep: tuple[str, ...] = ()) -> DataFrame:
    """Counts that the rules use, one row per document. A null text has no words.

    Repeated three-word windows are found by sorting their 64-bit hashes
    within the row; a text without a repeat is not sorted.
    """
    text = documents.select(key, *keep, F.coalesce("text", F.lit("")).alias("text"))
    bare = F.btrim("text", F.lit(" \t\n\x0b\x0c\r"))
    split = (text.withColumn("words", F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, SPACE)))
             .withColumn("lines", F.filter(F.split("text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")))
             .withColumn("hashes", F.expr("""if(size(words) < 4, array(), transform(
                 sequence(0, size(words) - 3), i -> xxhash64(words[i], words[i + 1], words[i + 2])))"""))
             .withColumn("windows", F.expr("""if(size(array_distinct(hashes)) = size(hashes), array(),
                 sort_array(transform(hashes, (h, i) -> struct(h as hash, i as at))))""")))
    # A window is repeated if a neighbour in hash order has the same hash.
    starts = F.expr("""sort_array(transform(filter(windows, (w, i) ->
        (i > 0 and windows[i - 1].hash = w.hash) or
        (i < size(windows) - 1 and windows[i + 1].hash = w.hash)), w -> w.at))""")
    return split.withColumn("starts", starts).select(
        key, *keep, F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace("text", "[^#*$%&|<>]+", "")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.expr("""aggregate(starts, struct(-3 as last, 0L as n),
            (a, at) -> struct(at as last, a.n + least(3, at - a.last) as n), a -> a.n)""").alias("n_repeat_words"))


def binomial_tail(found: str, trials: str, chance: float) -> Column:
    """Exact probability of at most ``found`` successes in ``trials``, summed in logarithms."""
    step = f"(ln(({trials} - i + 1) / i) + ln({chance!r} / {1 - chance!r}))"
    return F.expr(f"""exp(aggregate(if({found} < 1, array(), sequence(1L, {found})),
        struct({trials} * ln({1 - chance!r}) as term, {trials} * ln({1 - chance!r}) as total),
        (a, i) -> struct(a.term + {step} as term,
            greatest(a.total, a.term + {step}) + ln(1 + exp(-abs(a.total - a.term - {step}))) as total),
        a -> a.total))""")


def stratum_name(stratum: str) -> Column:
    return F.coalesce(F.col(stratum).cast("string"), F.lit(""))


def select_cutoffs(labelled: DataFrame, stratum: str, risk: float = RISK, level: float = LEVEL) -> DataFrame:
    """Admissible cutoffs: stratum, rule, cutoff and the counts of all the stratum's rules together.

    ``labelled`` has the features, the stratum and ``quality`` (1 good, 0 bad).
    A rule's steps follow those of the rules before it, which stay at their
    last cutoff. The cutoffs come from bad documents only, so the good ones
    test a sequence that does not depend on them. A stratum with too few good
    documents for any guarantee gets no cutoff.
    """
    rows = labelled.where("quality in (0, 1)").select(
        stratum_name(stratum).alias("stratum"), "quality", F.expr(BASE_FAILED).alias("base_failed"),
        *(F.expr(ratio).cast("double").alias(name) for name, ratio in RULES.items()))
    grid = rows.where("quality = 0 and not base_failed").groupBy("stratum").agg(
        *(F.transform(F.percentile_approx(name, STEPS, 10_000), lambda q: q * 0.999).alias(f"{name}_cutoffs")
          for name in RULES))
    # Later steps reject all that earlier ones do, so each row counts once, at the first step that rejects it.
    first = F.least(*(F.when(F.col(name) > F.element_at(f"{name}_cutoffs", -1), F.expr(
        f"{i * len(STEPS)} + size(filter({name}_cutoffs, cutoff -> {name} <= cutoff))")) for i, name in enumerate(RULES)))
    counts = (rows.join(F.broadcast(grid), "stratum").groupBy("stratum", first.alias("step"))
              .agg(F.sum("quality").alias("good"), F.sum(1 - F.col("quality")).alias("bad")))
    strata = rows.where("quality = 1").agg(F.count_distinct("stratum").alias("strata"))
    whole = Window.partitionBy("stratum")  # a few rows per stratum
    so_far = whole.orderBy(F.col("step").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, 0)
    best = (counts.select("stratum", "step", F.sum("good").over(whole).alias("good"),
                          F.sum("good").over(so_far).alias("good_rejected"), F.sum("bad").over(so_far).alias("bad_rejected"))
            .where("step is not null").crossJoin(F.broadcast(strata))  # one row
            .where(F.col("good_rejected") < risk * F.col("good"))
            .where(binomial_tail("good_rejected", "good", risk) <= level / F.col("strata"))
            .withColumn("gain", F.col("bad_rejected") - WORTH * F.col("good_rejected")).where("gain > 0")
            .groupBy("stratum").agg(F.max_by(F.struct("step", "good", "good_rejected", "bad_rejected"),
                                             F.struct("gain", -F.col("step"))).alias("best")))
    chosen = F.array(*(F.when(F.col("best.step") >= i * len(STEPS), F.struct(
        F.lit(name).alias("rule"), F.element_at(f"{name}_cutoffs", F.least(
            F.col("best.step") - i * len(STEPS) + 1, F.lit(len(STEPS)))).alias("cutoff"))) for i, name in enumerate(RULES)))
    return (best.join(grid, "stratum").select("stratum", F.explode(F.array_compact(chosen)).alias("rule"), "best")
            .select("stratum", "rule.*", "best.good", "best.good_rejected", "best.bad_rejected"))


def without_cutoffs(labelled: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Strata of labelled documents that only the base rules judge: stratum, good (documents)."""
    return (labelled.where("quality in (0, 1)").groupBy(stratum_name(stratum).alias("stratum"))
            .agg(F.count_if(F.expr("quality = 1")).alias("good")).join(cutoffs, "stratum", "left_anti"))


def judge(counted: DataFrame, cutoffs: DataFrame, stratum: str) -> DataFrame:
    """Add base_failed, failed_rules and kept to documents with features."""
    limits = cutoffs.groupBy("stratum").agg(F.map_from_entries(F.collect_list(F.struct("rule", "cutoff"))).alias("limits"))
    failed = F.array_compact(F.array(*(F.when(F.expr(ratio) > F.col("limits")[name], F.lit(name))
                                       for name, ratio in RULES.items())))
    base = F.expr(BASE_FAILED)
    return (counted.withColumn("stratum", F.coalesce(F.col(stratum).cast("string"), F.lit("")))
            .join(limits, "stratum", "left").withColumn("base_failed", base).withColumn("failed_rules", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)).drop("limits", "stratum"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict of every document, with cutoffs per language."""
    checkpoint_dir(spark)
    counted = features(read(spark, data_dir, "documents"), keep=("lang",)).checkpoint()
    labels = read(spark, data_dir, "labels").select("doc_id", "quality")
    labelled = counted.join(labels, "doc_id")
    cutoffs = select_cutoffs(labelled, "lang").checkpoint()
    for row in without_cutoffs(labelled, cutoffs, "lang").take(100):
        logging.getLogger(__name__).warning("no cutoffs for %r: %d good documents", row.stratum, row.good)
    return judge(counted, cutoffs, "lang").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "failed_rules")
