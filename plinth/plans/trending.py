"""Trending-video jobs: how widely categories travel and which videos turn
controversial when they start trending.

Inputs are line tables of daily trending snapshots (12 comma-separated fields
per record). Groups are exact strings throughout: ``'Music'`` and ``'music '``
are different categories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plinth.functions.numeric import diff_long, growth_expr, wrap_long
from plinth.functions.text import char_count
from plinth.operators.sequence import with_previous
from plinth.operators.topk import first_n, top_k, top_k_per_group
from plinth.session import checkpoint_dir, work_path
from plinth.sinks.tables import with_report, write_table
from plinth.sinks.text import category_report_line, csv_line, write_lines
from plinth.sources.lines import load_lines
from plinth.sources.trending import (TRENDING_FIELDS, tag_trending, trending_keys, trending_records,
                                     trending_rejects, usable_growth_records)

GROUP = ["video_id", "category", "country"]
APPEARANCE_ORDER = ["trending_date", "likes", "dislikes"]


def ratio_half_up_2(num, den):
    """num / den rounded half up to 2 decimals, in exact integer arithmetic."""
    return ((F.lit(200) * num + den) / (F.lit(2) * den)).cast("bigint") / F.lit(100.0)


# ---------------------------------------------------------------- reach

def category_reach(lines: DataFrame) -> DataFrame:
    """Per category: distinct videos, distinct (video, country) pairs, and
    their ratio (mean countries per video) rounded half up to 2 decimals.

    Plan: distinct (category, video, country) with a map-side partial
    distinct (a hot video collapses to one row per task and country), then
    countries per (category, video), then one small aggregate per category.
    """
    triples = trending_keys(lines).select("category", "video_id", "country").distinct()
    per_video = triples.groupBy("category", "video_id").agg(F.count(F.lit(1)).alias("countries"))
    return (per_video.groupBy("category")
            .agg(F.count(F.lit(1)).alias("videos"),
                 F.sum("countries").cast("bigint").alias("video_countries"))
            .withColumn("avg_countries", ratio_half_up_2(F.col("video_countries"), F.col("videos"))))


def write_category_reach(reach: DataFrame, path: str) -> None:
    """``CATEGORY: X.XX`` per category, sorted by category; refuses an existing folder."""
    write_lines(reach, category_report_line(), path, order=["category"])


def category_reach_report(lines: DataFrame, output: str) -> DataFrame:
    """Write the reach of every category to a new folder and return the written lines."""
    write_category_reach(category_reach(lines), output)
    return lines.sparkSession.read.option("lineSep", "\n").text(output).toDF("line")


def country_overlap(lines: DataFrame) -> DataFrame:
    """Per two countries: videos that trend in both, and in which they trend first.

    A video is reduced to its pattern, the countries it trended in with the
    turn in which they came. Videos of one pattern are counted together, and
    only the distinct patterns are expanded into pairs of countries.
    """
    recs = trending_records(lines, keep_position=False).where(F.col("trending_date").isNotNull())
    first = recs.groupBy("video_id", "country").agg(F.min("trending_date").alias("day"))
    video = first.groupBy("video_id").agg(F.array_sort(F.collect_list(F.struct("country", "day"))).alias("c"))
    patterns = (video.where("size(c) > 1")
                .select(F.expr("transform(c, x -> struct(x.country as country, "
                               "array_position(array_sort(array_distinct(c.day)), x.day) as turn))").alias("p"))
                .groupBy("p").agg(F.count(F.lit(1)).alias("n")))
    pairs = patterns.select("n", F.explode(F.expr(
        "flatten(transform(p, (x, i) -> transform(slice(p, i + 2, size(p)), "
        "y -> struct(x.country as country_a, y.country as country_b, y.turn - x.turn as later))))")).alias("q"))
    return (pairs.select("n", "q.*").groupBy("country_a", "country_b")
            .agg(F.sum("n").alias("shared_videos"),
                 F.sum(F.when(F.col("later") > 0, F.col("n")).otherwise(0)).alias("first_in_a"),
                 F.sum(F.when(F.col("later") < 0, F.col("n")).otherwise(0)).alias("first_in_b")))


def trending_runs(lines: DataFrame) -> DataFrame:
    """Per video and country, every run of successive days on the trending list, and the pause before it.

    Lines shrink to distinct days first, already on the task that reads them.
    So even a video with most of all lines has no more rows than there are
    days (a date has a year of this century), and a window can hold them.
    """
    days = (trending_records(lines, keep_position=False).where(F.col("trending_date").isNotNull())
            .select("video_id", "country", F.col("trending_date").alias("day")).distinct())
    series = Window.partitionBy("video_id", "country")
    # Within a run, days and their numbers grow alike, so their difference names the run.
    run = F.date_sub("day", F.row_number().over(series.orderBy("day"))).alias("run")
    runs = days.select("*", run).groupBy("video_id", "country", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).cast("int").alias("days"))
    pause = F.date_diff("first_day", F.lag("last_day").over(series.orderBy("first_day"))) - 1
    return runs.select("video_id", "country", "first_day", "last_day", "days", pause.alias("pause"))


def category_reach_approx(lines: DataFrame, lg_k: int = 14) -> DataFrame:
    """Category reach from HyperLogLog sketches: one pass, no distinct shuffle.

    Each task keeps one fixed-size sketch per category (2^lg_k registers;
    relative error about 1.04 / 2^(lg_k/2), under 1% at the default), so
    memory does not grow with the number of videos, and only the sketches
    are shuffled. A (video, country) pair is sketched as the length-prefixed
    text ``len(video):video country``, which no other pair can produce.
    """
    keys = trending_keys(lines)
    pair = F.concat(F.length("video_id").cast("string"), F.lit(":"), F.col("video_id"), F.col("country"))
    return (keys.groupBy("category")
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("video_id", lg_k)).alias("videos_est"),
                 F.hll_sketch_estimate(F.hll_sketch_agg(pair, lg_k)).alias("pairs_est"))
            .withColumn("avg_countries", F.col("pairs_est") / F.col("videos_est")))


def video_country_spread(lines: DataFrame) -> DataFrame:
    """Per (category, video): distinct countries, records, first and last date."""
    recs = trending_records(lines, keep_position=False)
    return (recs.groupBy("category", "video_id")
            .agg(F.count_distinct("country").alias("countries"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("trending_date").alias("first_date"),
                 F.max("trending_date").alias("last_date")))


def trending_daily_videos(lines: DataFrame) -> DataFrame:
    """Per (date, country): distinct videos and records; undated records left out."""
    recs = trending_records(lines, keep_position=False).where(F.col("trending_date").isNotNull())
    return (recs.groupBy("trending_date", "country")
            .agg(F.count_distinct("video_id").alias("videos"),
                 F.count(F.lit(1)).alias("records")))


# ---------------------------------------------------------------- ingest

def ingest_counts(lines: DataFrame) -> DataFrame:
    """Lines read, records accepted and distinct (video, category, country) groups."""
    t = tag_trending(lines)
    group = F.when(F.col("accepted"),
                   F.struct(F.get("fields", 0), F.get("fields", 3), F.get("fields", 11)))
    return t.agg(F.count(F.lit(1)).alias("lines"),
                 F.count_if(F.col("accepted")).alias("records"),
                 F.count_distinct(group).alias("groups"))


def total_text_length(lines: DataFrame) -> DataFrame:
    """Sum of code-point lengths of all lines (terminators excluded), 64-bit."""
    return lines.agg(F.coalesce(F.sum(char_count("line")), F.lit(0)).cast("bigint").alias("chars"))


def trending_dedup(lines: DataFrame) -> DataFrame:
    """One row per distinct accepted line: copies and the earliest (path, offset).

    A partial aggregate folds re-sent copies map-side before the shuffle.
    """
    acc = tag_trending(lines).where("accepted")
    return (acc.groupBy("line")
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.min(F.struct("path", "offset")).alias("first"))
            .select("line", "copies", F.col("first.path").alias("first_path"),
                    F.col("first.offset").alias("first_offset")))


def trending_load(lines: DataFrame, output: str) -> DataFrame:
    """Load trending files into a new folder and account for every line of every file.

    Writes ``source`` (each distinct record line with its earliest position),
    ``records`` (those lines typed) and ``rejects``. Returns, per file, its
    lines and how many of them are headers, rejected, repeats and loaded.
    """
    spark = lines.sparkSession
    (trending_dedup(lines).select(F.col("first_path").alias("path"), F.col("first_offset").alias("offset"), "line")
     .write.mode("errorifexists").parquet(f"{output}/source"))
    source = spark.read.parquet(f"{output}/source")
    trending_records(source, keep_position=False).write.mode("errorifexists").parquet(f"{output}/records")
    trending_rejects(lines).write.mode("errorifexists").parquet(f"{output}/rejects")
    of_file = tag_trending(lines).groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if((F.col("n_fields") == TRENDING_FIELDS) & ~F.col("accepted")).alias("headers"),
        F.count_if(F.col("n_fields") != TRENDING_FIELDS).alias("rejected"))
    loaded = source.groupBy("path").agg(F.count(F.lit(1)).alias("loaded"))
    kept = F.coalesce("loaded", F.lit(0))
    return of_file.join(loaded, "path", "left").select(
        "path", "lines", "headers", "rejected",
        (F.col("lines") - F.col("headers") - F.col("rejected") - kept).alias("repeats"), kept.alias("loaded"))


# ---------------------------------------------------------------- growth

def first_two_appearances(lines: DataFrame) -> DataFrame:
    """The two earliest usable records of every (video, category, country)."""
    recs = usable_growth_records(lines)
    two = first_n(recs, GROUP, [F.col(c) for c in APPEARANCE_ORDER], 2, "appearance")
    return two.select(*GROUP, F.col("appearance").cast("int"), *APPEARANCE_ORDER)


def dislike_growth_from(records: DataFrame) -> DataFrame:
    """Growth per group from usable records (group keys, date, likes, dislikes)."""
    two = first_n(records, GROUP, [F.col(c) for c in APPEARANCE_ORDER], 2, "rn")
    first = F.col("rn") == 1
    second = F.col("rn") == 2
    # The window output is already clustered by the group keys: no new shuffle.
    agg = two.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(first, F.col("likes"))).alias("l1"),
        F.max(F.when(first, F.col("dislikes"))).alias("d1"),
        F.max(F.when(second, F.col("likes"))).alias("l2"),
        F.max(F.when(second, F.col("dislikes"))).alias("d2"))
    return (agg.where(F.col("n") == 2)
            .select(*GROUP, growth_expr(F.col("l1"), F.col("d1"), F.col("l2"), F.col("d2"))
                    .alias("growth")))


def dislike_growth(lines: DataFrame) -> DataFrame:
    """(dislikes2 - dislikes1) - (likes2 - likes1) over each group's first two
    appearances, ordered by (date, likes, dislikes). One-record groups drop out."""
    return dislike_growth_from(usable_growth_records(lines))


def _growth_rank_order(*tie_keys):
    return [F.col("growth").desc()] + [F.col(k).asc() for k in tie_keys]


def controversial_top_k(lines: DataFrame, k: int = 10, positive_only: bool = False) -> DataFrame:
    """The k groups with the largest growth, ranked 1..k; ties by video, category, country."""
    g = dislike_growth(lines)
    if positive_only:
        g = g.where(F.col("growth") > 0)
    ranked = top_k(g, _growth_rank_order(*GROUP), k, "rank")
    return ranked.select("rank", "video_id", "growth", "category", "country")


def write_ranked(ranked: DataFrame, path: str) -> None:
    """Headerless ``video_id,growth,category,country`` lines in rank order."""
    write_lines(ranked, csv_line("video_id", "growth", "category", "country"), path,
                order=["rank"])


def controversial_report(lines: DataFrame, output: str, k: int = 10) -> DataFrame:
    """Write the k ranked groups as lines to a new folder: rank and line."""
    checkpoint_dir(lines.sparkSession)
    ranked = controversial_top_k(lines, k).checkpoint()
    write_ranked(ranked, output)
    return ranked.select("rank", csv_line("video_id", "growth", "category", "country").alias("line"))


def controversial_top_per_country(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per country, the k largest growths; ties by video, then category."""
    g = dislike_growth(lines)
    ranked = top_k_per_group(g, ["country"], _growth_rank_order("video_id", "category"), k)
    return ranked.select("country", "rank", "video_id", "category", "growth")


def controversial_top_per_category(lines: DataFrame, k: int = 10) -> DataFrame:
    """Per category, the k largest growths; ties by video, then country."""
    g = dislike_growth(lines)
    ranked = top_k_per_group(g, ["category"], _growth_rank_order("video_id", "country"), k)
    return ranked.select("category", "rank", "video_id", "country", "growth")


def category_growth_summary(lines: DataFrame) -> DataFrame:
    """Per category: groups, positive ones, total/max/min/mean growth."""
    g = dislike_growth(lines)
    return (g.groupBy("category")
            .agg(F.count(F.lit(1)).alias("groups"),
                 F.count_if(F.col("growth") > 0).alias("positive"),
                 wrap_long(F.sum(F.col("growth").cast("decimal(28,0)"))).alias("total_growth"),
                 F.max("growth").alias("max_growth"),
                 F.min("growth").alias("min_growth"))
            .withColumn("mean_growth", F.col("total_growth") / F.col("groups")))


def growth_quantiles_approx(lines: DataFrame, k: int = 800) -> DataFrame:
    """Per category, approximate median and 90th percentile of growth.

    A KLL sketch of integers keeps a bounded sample of the values themselves
    per category and task; at k = 800 the rank error is about 0.4 %.
    """
    g = dislike_growth(lines).groupBy("category").agg(
        F.count(F.lit(1)).alias("groups"), F.kll_sketch_agg_bigint("growth", k).alias("s"))
    return g.select("category", "groups", F.kll_sketch_get_quantile_bigint("s", F.lit(0.5)).alias("p50"),
                    F.kll_sketch_get_quantile_bigint("s", F.lit(0.9)).alias("p90"))


def daily_dislike_growth(lines: DataFrame, partitions: int | None = None) -> DataFrame:
    """Every appearance after the first with its change since the previous one.

    The records are ordered over range partitions, so a hot video never lands
    in one task.
    """
    recs = usable_growth_records(lines)
    seq = with_previous(recs, GROUP, APPEARANCE_ORDER, ["likes", "dislikes"], partitions)
    later = seq.where(F.col("appearance") >= 2)
    dl = diff_long(F.col("likes"), F.col("prev_likes"))
    dd = diff_long(F.col("dislikes"), F.col("prev_dislikes"))
    return later.select(*GROUP, "appearance", "trending_date",
                        dl.alias("delta_likes"), dd.alias("delta_dislikes"),
                        growth_expr(F.col("prev_likes"), F.col("prev_dislikes"),
                                    F.col("likes"), F.col("dislikes")).alias("growth"))


def controversial_trend_typed(lines: DataFrame, k: int = 10) -> DataFrame:
    """Typed-record controversy report: the top-k groups by dislike growth,
    with both appearances' dates and the like and dislike changes."""
    usable = (trending_records(lines, keep_position=False)
              .select("video_id", "category", "country", "trending_date", "likes", "dislikes")
              .dropna(subset=["trending_date", "likes", "dislikes"]))
    two = first_n(usable, GROUP, [F.col(c) for c in APPEARANCE_ORDER], 2, "rn")
    a = two.groupBy(*GROUP).agg(
        F.count(F.lit(1)).alias("n"),
        F.max(F.when(F.col("rn") == 1, F.struct(*APPEARANCE_ORDER))).alias("r1"),
        F.max(F.when(F.col("rn") == 2, F.struct(*APPEARANCE_ORDER))).alias("r2"))
    g = a.where(F.col("n") == 2).select(
        *GROUP,
        F.col("r1.trending_date").alias("first_date"),
        F.col("r2.trending_date").alias("second_date"),
        diff_long(F.col("r2.likes"), F.col("r1.likes")).alias("likes_change"),
        diff_long(F.col("r2.dislikes"), F.col("r1.dislikes")).alias("dislikes_change"),
        growth_expr(F.col("r1.likes"), F.col("r1.dislikes"), F.col("r2.likes"),
                    F.col("r2.dislikes")).alias("growth"))
    return top_k(g, _growth_rank_order(*GROUP), k, "rank").select(
        "rank", "video_id", "category", "country", "first_date", "second_date",
        "likes_change", "dislikes_change", "growth")


# ---------------------------------------------------------------- runners

def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_lines(spark, data_dir, "trend_lines")


def category_reach_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean countries per video by category, written as a table with its report lines."""
    return with_report(category_reach(_lines(spark, data_dir)), write_category_reach, work_path(spark, "reach"))


def category_reach_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written report lines of category reach."""
    return category_reach_report(_lines(spark, data_dir), work_path(spark, "category-reach"))


def controversial_top10_report_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The written ranking of the ten largest dislike growths."""
    return controversial_report(_lines(spark, data_dir), work_path(spark, "controversial-top10"))


def country_overlap_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos shared by every two countries, and where they trend first."""
    return country_overlap(_lines(spark, data_dir))


def trending_runs_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long videos trend in a country without a break, and after what pause they come back."""
    return trending_runs(_lines(spark, data_dir))


def trending_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the trending files and account for their lines, per file."""
    return trending_load(_lines(spark, data_dir), work_path(spark, "trending-load"))


def category_reach_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Category reach from HyperLogLog sketches over the trending lines."""
    return category_reach_approx(_lines(spark, data_dir))


def video_country_spread_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Countries, records and date span per category and video."""
    return video_country_spread(_lines(spark, data_dir))


def trending_daily_videos_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct videos and records per trending date and country."""
    return trending_daily_videos(_lines(spark, data_dir))


def trending_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed trending records, as written to a new table."""
    return write_table(trending_records(_lines(spark, data_dir)), work_path(spark, "trending-typed"))


def trending_rejects_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trending lines that cannot be records, with their field count."""
    return trending_rejects(_lines(spark, data_dir))


def ingest_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines read, records accepted and distinct groups, as one row."""
    return ingest_counts(_lines(spark, data_dir))


def total_text_length_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total code points over all trending lines."""
    return total_text_length(_lines(spark, data_dir))


def trending_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct accepted trending line, as written to a new table."""
    return write_table(trending_dedup(_lines(spark, data_dir)), work_path(spark, "trending-dedup"))


def first_two_appearances_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The two earliest usable records of every (video, category, country)."""
    return first_two_appearances(_lines(spark, data_dir))


def dislike_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dislike growth between the first two appearances of every group."""
    return dislike_growth(_lines(spark, data_dir))


def controversial_top10_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest dislike growths, any sign, written as a table with its report lines."""
    ranked = controversial_top_k(_lines(spark, data_dir), 10)
    return with_report(ranked, write_ranked, work_path(spark, "top10"))


def controversial_top10_positive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest positive dislike growths, written as a table with its report lines."""
    ranked = controversial_top_k(_lines(spark, data_dir), 10, positive_only=True)
    return with_report(ranked, write_ranked, work_path(spark, "top10-positive"))


def controversial_top_per_country_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest dislike growths per country."""
    return controversial_top_per_country(_lines(spark, data_dir))


def controversial_top_per_category_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten largest dislike growths per category."""
    return controversial_top_per_category(_lines(spark, data_dir))


def category_growth_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dislike-growth statistics per category."""
    return category_growth_summary(_lines(spark, data_dir))


def growth_quantiles_approx_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of growth per category."""
    return growth_quantiles_approx(_lines(spark, data_dir))


def daily_dislike_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change since the previous appearance for every later appearance."""
    return daily_dislike_growth(_lines(spark, data_dir))


def controversial_trend_typed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed-record controversy report (top ten with both appearances)."""
    return controversial_trend_typed(_lines(spark, data_dir))
