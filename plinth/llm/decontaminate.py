"""Find benchmark passages in documents by a prefix-filtered set join.

Every benchmark item is cut into windows, and windows into shingles. All
shingles of a window must occur in a document for the window to occur, so it
is enough to look for one of them: the rarest in the documents. Its place
gives the only place where the window can start. Length and position rule
most of these out; the rest are verified shingle by shingle. The documents
are read once, and only places that hold a benchmark shingle leave the scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window

from plinth.llm.text import read
from plinth.session import checkpoint_dir

#: Words per window and per shingle; a shorter item is one window, a shorter window one shingle.
WINDOW, SHINGLE = 10, 5
#: Up to so many distinct benchmark shingles (16 bytes each) are broadcast, more are joined by a shuffle.
BROADCAST_SHINGLES = 1_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
BREAK = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text: str) -> Column:
    """Lower-cased words of letters, digits and non-ASCII characters; none for null."""
    return F.array_remove(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAK), "")


def shingles(column: str, length: int) -> str:
    """Expression for (place, hash) of every run of ``length`` words, by 64-bit hashes."""
    run = ", ".join(f"{column}[i + {k}]" for k in range(length))
    return f"""if(size({column}) < {length}, array(), transform(
        sequence(0, size({column}) - {length}), i -> struct(i as place, xxhash64({length}, {run}) as hash)))"""


def item_windows(benchmark: DataFrame, item: str = "item_id") -> DataFrame:
    """Distinct windows of the benchmark: item, window, its length and its shingles."""
    cut = benchmark.select(F.col(item).cast("string").alias("item"), words("text").alias("words")).where("size(words) > 0")
    run = cut.withColumn("length", F.least(F.size("words"), F.lit(WINDOW)))
    each = run.select("item", "length", F.explode_outer(F.expr(
        "transform(sequence(1, size(words) - length + 1), i -> slice(words, i, length))")).alias("run")).distinct()
    by_length = F.coalesce(*(F.when(F.col("length") >= k if k == SHINGLE else F.col("length") == k,
                                    F.expr(shingles("run", k))) for k in range(SHINGLE, 0, -1)))
    return each.select("item", "length", F.xxhash64("length", "run").alias("window"), by_length.alias("shingles"))


def find_occurrences(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> tuple[DataFrame, DataFrame]:
    """Documents with their word counts, and every occurrence of a benchmark window.

    The first table has key and n_words; the second key, start, length, item.
    """
    checkpoint_dir(documents.sparkSession)
    windows = item_windows(benchmark).checkpoint()
    parts = windows.select("window", "length", F.explode_outer("shingles").alias("shingle")).select(
        "window", "length", "shingle.*").distinct()
    wanted = parts.select("hash", F.least("length", F.lit(SHINGLE)).alias("size")).distinct().checkpoint()
    sizes = wanted.groupBy("size").count().collect()  # at most SHINGLE rows
    small = sum(row["count"] for row in sizes) <= BROADCAST_SHINGLES
    runs = ", ".join(shingles("words", row["size"]) for row in sizes) or "array()"
    places = (documents.select(key, words("text").alias("words"))
              .select(key, F.size("words").alias("n_words"),
                      F.expr(f"concat(array(struct(-1 as place, 0L as hash)), {runs})").alias("places"))
              .select(key, "n_words", F.explode_outer("places").alias("at")).select(key, "n_words", "at.*"))
    # (explode_outer, since Spark derives a filter from explode that repeats the whole expression per word.)
    # Place -1 stands for the document itself, so that one scan gives both tables.
    marks = wanted.select("hash").union(documents.sparkSession.range(1).select(F.lit(0).cast("long").alias("hash")))
    found = places.join(F.broadcast(marks) if small else marks, "hash", "left_semi").checkpoint()
    hits = found.where("place >= 0")
    seen = hits.groupBy("hash").count()
    first = (parts.join(seen, "hash").groupBy("window", "length")
             .agg(F.min_by(F.struct("hash", "place"), F.struct("count", "hash", "place")).alias("rarest"))
             .select("window", "length", F.col("rarest.hash").alias("hash"), F.col("rarest.place").alias("skip")))
    starts = (hits.join(first, "hash").withColumn("start", F.col("place") - F.col("skip"))
              .where("start >= 0 and start + length <= n_words").select(key, "window", "length", "start").distinct())
    whole = parts.groupBy("window").agg(F.count("*").alias("n_shingles"))
    sure = (starts.join(parts.select("window", "hash", F.col("place").alias("skip")), "window")
            .withColumn("place", F.col("start") + F.col("skip"))
            .join(hits.select(key, "place", "hash").distinct(), [key, "place", "hash"], "left_semi")
            .groupBy(key, "window", "length", "start").count().join(whole, "window").where("count = n_shingles"))
    return (found.where("place < 0").groupBy(key).agg(F.max("n_words").alias("n_words")),
            sure.join(windows.select("window", "item"), "window").select(key, "start", "length", "item"))


def contamination(documents: DataFrame, benchmark: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per document: n_words, n_hit, n_items, items_sha256, contaminated.

    ``n_hit`` counts the words inside any occurrence, each once. Documents and
    items without words match nothing. Rows that repeat an id count as one document.
    """
    counted, occurrences = find_occurrences(documents, benchmark, key)
    occurrences = occurrences.checkpoint()
    spans = occurrences.groupBy(key, "start").agg(F.max(F.expr("start + length")).alias("end"))
    before = Window.partitionBy(key).orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    covered = (spans.withColumn("from", F.greatest("start", F.coalesce(F.max("end").over(before), F.lit(0))))
               .groupBy(key).agg(F.sum(F.greatest(F.lit(0), F.col("end") - F.col("from"))).alias("n_hit")))
    items = (occurrences.select(key, "item").distinct().groupBy(key)
             .agg(F.count("*").alias("n_items"), F.array_join(F.sort_array(F.collect_list("item")), ",").alias("items")))
    hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    return (counted.join(covered, key, "left").join(items, key, "left")
            .select(key, F.col("n_words").cast("long").alias("n_words"), hit.alias("n_hit"),
                    F.coalesce("n_items", F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce("items", F.lit("")), 256).alias("items_sha256"), (hit > 0).alias("contaminated")))


def document_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark passages in every document."""
    return contamination(read(spark, data_dir, "documents"), read(spark, data_dir, "benchmark"))
