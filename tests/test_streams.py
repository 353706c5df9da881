"""Streams over files that arrive in several batches, with stops and restarts.

Each test writes a small line table as several Parquet files, runs the
stream one file per micro-batch, stops, adds files, restarts from the same
checkpoint, and compares the final result with the batch job on all lines.
"""

import os

import pytest

from plinth.plans import keyed, revenue, trending
from plinth.streaming import revenue as RS
from plinth.streaming import sensor as SS
from plinth.streaming import trending as TS
from plinth.streaming.common import read_latest, run_until_caught_up
from plinth.testing import same_rows




def _land(spark, folder, name, rows, path):
    """Drop one Parquet file of lines into the landing folder."""
    import pyarrow as pa
    import pyarrow.parquet as pq
    offsets, o = [], 0
    for line in rows:
        offsets.append(o)
        o += len(line.encode("utf-8")) + 1
    table = pa.table({"path": [path] * len(rows), "offset": pa.array(offsets, pa.int64()), "line": rows})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


# Made-up trending lines for the tests.
TREND = [
    "a,18.03.02,10,Music,t,1,13,900,0,False,False,US",
    "b,18.01.02,10,Music,t,1,25,60,0,False,False,US",
    "video_id,trending_date,category_id,category,publish_time,views,likes,dislikes,comment_count,ratings_disabled,video_error_or_removed,country",
    "a,18.02.02,10,Music,t,1,12,31,0,False,False,US",
    "c,18.01.02,23,Comedy,t,1,1,1,0,False,False,DE",
    "c,18.02.02,23,Comedy,t,1,101,6,0,False,False,DE",
    "a,18.01.02,10,Music,t,1,5,0,0,False,False,GB",
    "b,18.31.01,10,Music,t,1,20,10,0,False,False,US",
    # A late line with an earlier date changes the group's first two.
    "a,18.01.01,10,Music,t,1,10,1,0,False,False,US",
    "bad,line",
]


def test_trending_streams_resume_and_match_batch(spark, scratch):
    land, ck1, ck2 = f"{scratch}/land", f"{scratch}/ck1", f"{scratch}/ck2"
    out1, out2 = f"{scratch}/reach", f"{scratch}/top"
    os.makedirs(land)
    _land(spark, land, "f1", TREND[:4], "/t/US.csv")
    _land(spark, land, "f2", TREND[4:6], "/t/DE.csv")
    run_until_caught_up(TS.start_category_reach(spark, land, ck1, out1, max_files_per_trigger=1))
    run_until_caught_up(TS.start_controversial_top10(spark, land, ck2, out2, max_files_per_trigger=1))
    _land(spark, land, "f3", TREND[6:], "/t/late.csv")
    run_until_caught_up(TS.start_category_reach(spark, land, ck1, out1, max_files_per_trigger=1))
    run_until_caught_up(TS.start_controversial_top10(spark, land, ck2, out2, max_files_per_trigger=1))
    # A restart with nothing new changes nothing.
    run_until_caught_up(TS.start_category_reach(spark, land, ck1, out1))
    everything = spark.read.parquet(land)
    reach = read_latest(spark, out1, TS.REACH_SCHEMA).collect()
    assert same_rows(reach, trending.category_reach(everything).collect())
    top = TS.current_top(spark, out2).collect()
    assert same_rows(top, trending.controversial_top_k(everything, 10).collect())
    os.rename(f"{out2}/v=2", f"{out2}/lost")
    with pytest.raises(FileNotFoundError, match="v=2"):
        TS.current_top(spark, out2)
    os.rename(f"{out2}/lost", f"{out2}/v=2")
    TS.compact_first_two(spark, out2)
    os.rename(f"{out2}/v=2", f"{out2}/lost")  # merged, so no longer read
    assert same_rows(TS.current_top(spark, out2).collect(), top)
    assert {r["video_id"]: r["growth"] for r in top if r["country"] == "US"}["a"] == (31 - 1) - (12 - 10)


def test_revenue_stream_resumes_and_matches_batch(spark, scratch):
    land, ck, out = f"{scratch}/land", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(land)
    rows = ["1,Jan,u,phone,10,x,x,x,x", "2,Jan,u,phone,NaN,x,x,x,x", "3,Feb,u,tablet,-2,x,x,x,x",
            "c0,month,c2,device,revenue,c5,c6,c7,c8", "4,Feb,u,tablet,6,x,x,x,x", "5,Feb,u, phone,1,x,x,x,x"]
    _land(spark, land, "f1", rows[:3], "/r/1.csv")
    run_until_caught_up(RS.start_avg_revenue(spark, land, ck, out))
    _land(spark, land, "f2", rows[3:], "/r/2.csv")
    run_until_caught_up(RS.start_avg_revenue(spark, land, ck, out))
    got = read_latest(spark, out, RS.AVG_SCHEMA).collect()
    assert same_rows(got, revenue.avg_revenue(spark.read.parquet(land)).collect())


def test_sensor_stream_upserts_and_ignores_replayed_older_lines(spark, scratch):
    land, ck, out = f"{scratch}/land", f"{scratch}/ck", f"{scratch}/out"
    os.makedirs(land)
    store = spark.createDataFrame([("0000001#TEM#t1", "old", "p", "℃"), ("0000009#TEM#t0", None, "p", None)],
                                  "row_key string, datas string, types string, units string")
    b1 = ["1,p,9,温度,20.5,℃,t1", "2,p,9,电量,3.3,,t1", "x,p,9,温度,1,℃,t1"]
    b2 = ["1,p,9,温度,21.0,℃,t1", "3,p,9,CO2,410,ppm,t2", "4,p,9"]
    _land(spark, land, "batch-0001", b1, "/s/batch-0001/gw000.csv")
    run_until_caught_up(SS.start_sensor_import(spark, store, land, ck, out, max_files_per_trigger=1))
    _land(spark, land, "batch-0002", b2, "/s/batch-0002/gw000.csv")
    run_until_caught_up(SS.start_sensor_import(spark, store, land, ck, out, max_files_per_trigger=1))
    # A batch writes only the keys that it touched.
    assert spark.read.parquet(f"{out}/table/v=2").count() == 2
    SS.compact_table(spark, out)
    # The first batch's file is re-sent under an older name: it must not win.
    _land(spark, land, "batch-0003", b1[:1], "/s/batch-0001/gw000.csv")
    run_until_caught_up(SS.start_sensor_import(spark, store, land, ck, out))
    got = {r["row_key"]: r["datas"] for r in SS.read_table(spark, out).collect()}
    assert got == {"0000001#TEM#t1": "21.0", "0000002#ELC#t1": "3.3", "0000003#CO2#t2": "410",
                   "0000009#TEM#t0": None}
    batch = keyed.sensor_import(spark.read.parquet(land), store)
    assert {r["row_key"]: r["datas"] for r in batch.collect()} == got
    rejects = spark.read.parquet(f"{out}/rejects").collect()
    assert sorted(r["reason"] for r in rejects) == ["fields", "id"]


def test_streams_read_a_folder_of_parts_by_path_and_uri(spark, scratch):
    os.makedirs(f"{scratch}/trend_lines.parquet")
    for n, part in enumerate((TREND[:5], TREND[5:])):
        _land(spark, f"{scratch}/trend_lines.parquet", f"p{n}", part, f"/t/{n}.csv")
    expected = trending.category_reach(spark.read.parquet(f"{scratch}/trend_lines.parquet")).collect()
    assert expected
    for folder in (scratch, f"file://{scratch}"):
        assert same_rows(TS.category_reach_stream_job(spark, folder).collect(), expected)


def test_a_missing_state_version_is_an_error(spark, scratch):
    land, out = f"{scratch}/land", f"{scratch}/reach"
    os.makedirs(land)
    _land(spark, land, "f1", TREND[:4], "/t/US.csv")
    run_until_caught_up(TS.start_category_reach(spark, land, f"{scratch}/ck", out))
    os.rename(f"{out}/totals/v=1", f"{out}/totals/lost")
    _land(spark, land, "f2", TREND[4:], "/t/DE.csv")
    with pytest.raises(Exception, match="v=1"):
        run_until_caught_up(TS.start_category_reach(spark, land, f"{scratch}/ck", out))
