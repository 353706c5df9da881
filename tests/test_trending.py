"""Trending jobs on small hand-built snapshots, including dirty and tricky rows."""

import random

from pyspark.sql import functions as F

from plinth.plans import trending as T
from tests.conftest import lines_df

# Made-up trending snapshot lines for the tests, including malformed ones.
HEADER = ("video_id,trending_date,category_id,category,publish_time,views,likes,dislikes,"
          "comment_count,ratings_disabled,video_error_or_removed,country")
SAMPLE = [
    HEADER,
    "a,18.01.02,10,Music,2018-01-30,100,10,1,0,False,False,US",
    "a,18.02.02,10,Music,2018-01-30,200,12,31,0,False,False,US",
    "a,18.03.02,10,Music,2018-01-30,950,13,900,0,False,False,US",
    "a,18.01.02,10,Music,2018-01-30,50,5,0,0,False,False,GB",
    "b,18.01.02,10,Music,2018-01-29,300,25,60,0,False,False,US",
    "b,18.31.01,10,Music,2018-01-29,150,20,10,0,False,False,US",
    "c,18.01.02,23,Comedy,2018-01-28,10,1,1,0,False,False,DE",
    "c,18.02.02,23,Comedy,2018-01-28,400,101,6,0,False,False,DE",
    "c,18.01.02,23,Comedy,2018-01-28,20,3,3,0,False,False,FR",
    "c,18.01.02,23,Comedy,2018-01-28,30,4,4,0,False,False,US",
    "d,18.01.02,23,Comedy,2018-01-28,30,4,4,0,False,False,",
    "too,short",
]


def test_category_reach_counts_each_pair_once(spark):
    got = {r["category"]: (r["videos"], r["video_countries"], r["avg_countries"])
           for r in T.category_reach(lines_df(spark, SAMPLE)).collect()}
    assert got == {"Comedy": (1, 3, 3.0), "Music": (2, 3, 1.5)}


def test_category_reach_rounds_half_up_and_keeps_exact_strings(spark):
    rows = [f"v{i},18.01.02,1,Music,x,1,1,1,1,true,false,{c}"
            for i, cs in enumerate([["US", "GB"], ["US"], ["US"], ["US"], ["US", "FR"],
                                    ["US", "DE"], ["US"], ["US"]]) for c in cs]
    rows.append("w,18.01.02,1,music ,x,1,1,1,1,true,false,US")
    got = {r["category"]: r["avg_countries"] for r in T.category_reach(lines_df(spark, rows)).collect()}
    # 11 pairs over 8 videos = 1.375 -> 1.38 (half up)
    assert got == {"Music": 1.38, "music ": 1.0}


def test_top10_and_positive_only(spark):
    df = lines_df(spark, SAMPLE)
    top = [(r["video_id"], r["growth"], r["category"], r["country"])
           for r in T.controversial_top_k(df, 10).orderBy("rank").collect()]
    assert top == [("b", 45, "Music", "US"), ("a", 28, "Music", "US"), ("c", -95, "Comedy", "DE")]
    pos = [r["video_id"] for r in T.controversial_top_k(df, 10, positive_only=True).orderBy("rank").collect()]
    assert pos == ["b", "a"]


def test_ingest_counts_and_text_length(spark):
    df = lines_df(spark, SAMPLE)
    r = T.ingest_counts(df).first()
    assert (r["lines"], r["records"], r["groups"]) == (13, 10, 6)
    assert T.total_text_length(df).first()["chars"] == sum(len(x) for x in SAMPLE)


def test_empty_input(spark):
    empty = spark.createDataFrame([], "path string, offset bigint, line string")
    r = T.ingest_counts(empty).first()
    assert (r["lines"], r["records"], r["groups"]) == (0, 0, 0)
    assert T.total_text_length(empty).first()["chars"] == 0
    assert T.category_reach(empty).count() == 0
    assert T.controversial_top_k(empty).count() == 0


def test_growth_uses_true_earliest_two_whatever_the_arrival_order(spark):
    # Days arrive as 2, 1, 3; two rows share a date; one date is impossible
    # (31 February) and one is in the future; likes beyond 32 bits.
    rows = [
        "x,18.02.03,1,Film,t,1,5000000000,100,0,false,false,US",
        "x,18.01.03,1,Film,t,1,4000000000,50,0,false,false,US",
        "x,18.03.03,1,Film,t,1,1,1,0,false,false,US",
        "y,18.05.05,1,Film,t,1,10,10,0,false,false,US",
        "y,18.05.05,1,Film,t,1,8,30,0,false,false,US",
        "z,18.31.02,1,Film,t,1,1,1,0,false,false,US",
        "z,99.01.01,1,Film,t,1,1,9,0,false,false,US",
        "z,18.01.01,1,Film,t,1,2,2,0,false,false,US",
    ]
    g = {r["video_id"]: r["growth"] for r in T.dislike_growth(lines_df(spark, rows)).collect()}
    # x: (100 - 50) - (5e9 - 4e9); y: same date, ordered by likes: (10 - 30) - (10 - 8)
    # z: the impossible date is unusable; 2018-01-01 then 2099-01-01
    assert g == {"x": 50 - 1000000000, "y": -22, "z": 8}


def test_growth_does_not_depend_on_row_order(spark):
    rows = SAMPLE[1:11] * 3
    base = sorted(T.dislike_growth(lines_df(spark, rows)).collect())
    random.Random(7).shuffle(rows)
    shuffled = T.dislike_growth(lines_df(spark, rows).repartition(5))
    assert sorted(shuffled.collect()) == base


def test_daily_growth_second_appearance_matches_dislike_growth(spark):
    df = lines_df(spark, SAMPLE)
    daily = T.daily_dislike_growth(df, partitions=3)
    second = {(r["video_id"], r["country"]): r["growth"]
              for r in daily.where(F.col("appearance") == 2).collect()}
    first_two = {(r["video_id"], r["country"]): r["growth"] for r in T.dislike_growth(df).collect()}
    assert second == first_two
    a3 = daily.where((F.col("video_id") == "a") & (F.col("appearance") == 3)).first()
    assert (a3["delta_likes"], a3["delta_dislikes"], a3["growth"]) == (1, 869, 868)


def test_daily_growth_splits_a_hot_group_over_partitions(spark):
    # One group holds most rows; numbering over range partitions must still
    # give consecutive appearances and the right predecessor.
    rows = [f"hot,18.{1 + i % 28:02d}.{1 + (i // 28) % 12:02d},1,M,t,1,{i},{2 * i},0,false,false,US"
            for i in range(300)]
    rows += [f"v{i},18.01.01,1,M,t,1,1,1,0,false,false,US" for i in range(20)]
    df = lines_df(spark, rows)
    results = []
    for partitions in (1, 7, 40):
        daily = T.daily_dislike_growth(df, partitions=partitions)
        hot = daily.where(F.col("video_id") == "hot").orderBy("appearance").collect()
        assert [r["appearance"] for r in hot] == list(range(2, 301))
        assert all(r["growth"] == r["delta_dislikes"] - r["delta_likes"] for r in hot)
        results.append(sorted(daily.collect()))
    # The result does not depend on where the partitions are cut.
    assert results[0] == results[1] == results[2]


def test_per_group_rankings(spark):
    df = lines_df(spark, SAMPLE)
    per_country = T.controversial_top_per_country(df).collect()
    assert {(r["country"], r["rank"], r["video_id"]) for r in per_country} == {
        ("US", 1, "b"), ("US", 2, "a"), ("DE", 1, "c")}
    per_cat = {(r["category"], r["rank"]): r["growth"] for r in T.controversial_top_per_category(df).collect()}
    assert per_cat == {("Music", 1): 45, ("Music", 2): 28, ("Comedy", 1): -95}


def test_rejects_and_typed_records(spark):
    rows = SAMPLE + ["", ",,,", "a,18.01.02,10,Music,x,1.2K,n/a,-,NaN,yes,FALSE,US,extra"]
    df = lines_df(spark, rows)
    rej = {r["line"]: r["fields"] for r in T.trending_rejects(df).collect()}
    assert rej == {"d,18.01.02,23,Comedy,2018-01-28,30,4,4,0,False,False,": 11, "too,short": 2,
                   "": 1, ",,,": 0, "a,18.01.02,10,Music,x,1.2K,n/a,-,NaN,yes,FALSE,US,extra": 13}
    typed = T.trending_records(lines_df(spark, ["a,18.01.02,x,M,p,1.2K,-5,,7,TRUE,no,US"]))
    r = typed.first()
    assert (r["category_id"], r["views"], r["likes"], r["dislikes"], r["comment_count"],
            r["ratings_disabled"], r["video_error_or_removed"]) == (None, None, -5, None, 7, True, None)


def test_category_reach_approx_close_to_exact(spark, small_dir):
    exact = {r["category"]: r for r in T.category_reach_job(spark, small_dir).collect()}
    approx = {r["category"]: r for r in T.category_reach_approx_job(spark, small_dir).collect()}
    assert set(exact) == set(approx)
    for c, e in exact.items():
        a = approx[c]
        assert abs(a["videos_est"] - e["videos"]) <= 0.05 * e["videos"]
        assert abs(a["pairs_est"] - e["video_countries"]) <= 0.05 * e["video_countries"]


def test_growth_quantiles_within_rank_tolerance(spark, small_dir):
    import math
    growth = T.dislike_growth_job(spark, small_dir).collect()
    by_cat = {}
    for r in growth:
        by_cat.setdefault(r["category"], []).append(r["growth"])
    for r in T.growth_quantiles_approx_job(spark, small_dir).collect():
        values = sorted(by_cat[r["category"]])
        n = len(values)
        assert r["groups"] == n
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            tol = max(1, int(0.01 * n))
            window = values[max(0, target - 1 - tol): target + tol]
            assert got in window


def test_category_reach_report_refuses_overwrite(spark, scratch):
    import pytest
    reach = T.category_reach(lines_df(spark, SAMPLE))
    out = f"{scratch}/reach"
    T.write_category_reach(reach, out)
    lines = sorted(r["value"] for r in spark.read.text(out).collect())
    assert lines == ["Comedy: 3.00", "Music: 1.50"]
    with pytest.raises(Exception):
        T.write_category_reach(reach, out)


def test_ranked_report_lines(spark, scratch):
    out = f"{scratch}/top"
    T.write_ranked(T.controversial_top_k(lines_df(spark, SAMPLE)), out)
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        "b,45,Music,US", "a,28,Music,US", "c,-95,Comedy,DE"]
