"""Sensor import, key lookups and sequential-key audits on hand-built rows."""

from pyspark.sql import functions as F

from plinth.functions.keys import sequential_key, sequential_key_text, sequential_number
from plinth.plans import keyed as K
from tests.conftest import lines_df

# Made-up sensor readings for the tests, including malformed lines.
BATCH = [
    "1,probe,9,温度,20.50,℃,2020-05-01 08:00:00",
    "2,probe,9,电量,3.30,,2020-05-01 08:00:00",
    "3,probe,9,CO2,410,ppm,2020-05-01 08:01:00",
    "1,probe,9,温度,21.00,℃,2020-05-01 08:00:00",
    "12345678,probe,9,湿度,40,%,2020-05-01 08:02:00",
    "x,probe,9,照度,5,lx,2020-05-01 08:03:00",
    "4,probe,9",
    "99999999999,probe,9,温度,1,℃,2020-05-01 08:00:00",
    "-7,probe,9, 温度,1,℃,2020-05-01 08:00:00",
]
EXPECTED = {
    "0000001#TEM#2020-05-01 08:00:00": ("21.00", "probe", "℃"),
    "0000002#ELC#2020-05-01 08:00:00": ("3.30", "probe", "NULL"),
    "0000003#CO2#2020-05-01 08:01:00": ("410", "probe", "ppm"),
    "12345678#HUM#2020-05-01 08:02:00": ("40", "probe", "%"),
    "-000007# 温度#2020-05-01 08:00:00": ("1", "probe", "℃"),
}


def _store(spark, rows):
    return spark.createDataFrame(rows, "row_key string, datas string, types string, units string")


def test_batch_latest_and_rejects(spark):
    df = lines_df(spark, BATCH)
    got = {r["row_key"]: (r["datas"], r["types"], r["units"]) for r in K.sensor_batch_latest(df).collect()}
    assert got == EXPECTED
    from plinth.sources.sensor import sensor_rejects
    rej = {r["line"]: r["reason"] for r in sensor_rejects(df).collect()}
    assert rej == {BATCH[5]: "id", BATCH[6]: "fields", BATCH[7]: "id"}


def test_import_overwrites_keeps_and_is_idempotent(spark, scratch):
    df = lines_df(spark, BATCH)
    store = _store(spark, [("0000001#TEM#2020-05-01 08:00:00", "1", "old", "℃"),
                           ("0000009#TEM#2020-04-01 08:00:00", None, "old", None)])
    merged = K.run_import(df, store, f"{scratch}/s1", f"{scratch}/m1", f"{scratch}/r1", partitions=2)
    got = {r["row_key"]: (r["datas"], r["types"], r["units"]) for r in merged.collect()}
    assert got == {**EXPECTED, "0000009#TEM#2020-04-01 08:00:00": (None, "old", None)}
    again = K.run_import(df, merged, f"{scratch}/s2", partitions=2)
    assert sorted(again.collect()) == sorted(merged.collect())
    manifest = sorted(r["value"] for r in spark.read.text(f"{scratch}/m1").collect())
    assert manifest == sorted(EXPECTED)
    keys = [r["row_key"] for r in spark.read.parquet(f"{scratch}/s1").collect()]
    assert keys == sorted(keys)


def test_change_log(spark):
    df = lines_df(spark, BATCH)
    store = _store(spark, [("0000001#TEM#2020-05-01 08:00:00", "21.00", "probe", "℃"),
                           ("0000002#ELC#2020-05-01 08:00:00", "3.30", "probe", None)])
    got = {r["row_key"]: r["change"] for r in K.import_change_log(df, store).collect()}
    assert got["0000001#TEM#2020-05-01 08:00:00"] == "unchanged"
    assert got["0000002#ELC#2020-05-01 08:00:00"] == "updated"
    assert got["0000003#CO2#2020-05-01 08:01:00"] == "inserted"


def test_lookups_repeat_requests_and_treat_null_cells_as_missing(spark):
    store = _store(spark, [("k1", "1", "t", "u"), ("k2", None, "t", "u")])
    req = spark.createDataFrame([(1, "k1"), (2, "k1"), (3, "k2"), (4, "K1"), (5, "k1 "), (6, "k3")],
                                "request_no bigint, row_key string")
    found = {r["request_no"]: r["found"] for r in K.lookup_keys(req, store).collect()}
    assert found == {1: True, 2: True, 3: False, 4: False, 5: False, 6: False}
    assert sorted(r["request_no"] for r in K.missing_keys(req, store).collect()) == [3, 4, 5, 6]
    first = K.lookup_first_keys(req, store, n=2).collect()
    assert sorted((r["request_no"], r["datas"]) for r in first) == [(1, "1"), (2, "1")]


def test_sequential_keys_both_ways(spark):
    cases = {0: "A00000001", 249999: "A00250000", 250000: "B00250001", 6249999: "Y06250000",
             6250000: "a06250001", 9999999: "o10000000"}
    df = spark.createDataFrame([(i,) for i in cases], "i bigint")
    got = {r["i"]: (r["k"], r["back"]) for r in
           df.select("i", sequential_key(F.col("i")).alias("k"),
                     sequential_number(sequential_key(F.col("i"))).alias("back")).collect()}
    assert got == {i: (k, i) for i, k in cases.items()}
    assert all(sequential_key_text(i) == k for i, k in cases.items())
    bad = spark.createDataFrame([("Z00000001",), ("A0000001",), ("B00000001",), ("A00000000",),
                                 ("A999999999999999999",), ("A9999999999999999999999",), ("\ufffd13823000000",)], "k string")
    assert [r[0] for r in bad.select(sequential_number(F.col("k"))).collect()] == [None] * 7


def test_key_range_audit_and_reads(spark):
    rows = [(sequential_key_text(i), None if i == 3 else f"c{i}") for i in range(10) if i not in (2, 5)]
    rows += [("junk", "x"), ("A999999999999999999", "x")]
    table = spark.createDataFrame(rows, "row_key string, c string")
    audit = {r["i"]: (r["row_key"], r["reason"]) for r in K.key_range_audit(table).collect()}
    assert audit == {2: ("A00000003", "absent"), 3: ("A00000004", "null"), 5: ("A00000006", "absent")}
    reads = K.sequential_key_reads(table, n=12).collect()
    assert len(reads) == 12 and sum(r["found"] for r in reads) == 7
    probe = {r["row_key"]: r["found"] for r in K.point_lookup(table, ["A00000001", "A00000004", "Z00000001"]).collect()}
    assert probe == {"A00000001": True, "A00000004": False, "Z00000001": False}


def test_store_range_scan_bounds(spark):
    table = _store(spark, [("0001000", "a", None, None), ("0001999#x", "b", None, None),
                           ("0002000", "c", None, None), ("0000999", "d", None, None)])
    got = sorted(r["row_key"] for r in K.store_range_scan(table, "0001000", "0002000").collect())
    assert got == ["0001000", "0001999#x"]


def test_import_refuses_to_overwrite_its_input(spark, scratch):
    import pytest
    store_path = f"{scratch}/store"
    _store(spark, [("k", "1", "t", "u")]).write.parquet(store_path)
    store = spark.read.parquet(store_path)
    with pytest.raises(ValueError):
        K.run_import(lines_df(spark, BATCH), store, store_path)


def test_readers_can_fail_on_bad_lines(spark):
    import pytest
    from plinth.sources.sensor import sensor_readings
    with pytest.raises(ValueError):
        sensor_readings(lines_df(spark, BATCH), on_error="fail")
    assert sensor_readings(lines_df(spark, BATCH[:5]), on_error="fail").count() == 5


def test_key_list_from_text_files(spark, scratch):
    import os
    from plinth.sources.keyed import read_keys
    for name, keys in (("b.txt", ["k3", "k1"]), ("a.txt", ["k2", "k2 "])):
        with open(os.path.join(scratch, name), "w") as f:
            f.write("".join(k + "\n" for k in keys))
    got = [(r["request_no"], r["row_key"]) for r in read_keys(spark, scratch).orderBy("request_no").collect()]
    assert got == [(0, "k2"), (1, "k2 "), (2, "k3"), (3, "k1")]


def test_upsert_replaces_matching_keys_and_keeps_other_rows_whole(spark):
    from plinth.operators.upsert import upsert
    old = _store(spark, [("a", "1", None, "u"), ("b", None, None, None)])
    new = _store(spark, [("a", "2", "t", None), ("c", "3", "t", "u")])
    got = {r["row_key"]: (r["datas"], r["types"], r["units"]) for r in upsert(old, new, "row_key", K.CELLS).collect()}
    assert got == {"a": ("2", "t", None), "b": (None, None, None), "c": ("3", "t", "u")}


def test_lookup_with_a_hot_key_under_skew_splitting(spark):
    # One key is asked for in most requests; small thresholds make adaptive
    # execution split its partition, and every request still gets one answer.
    store = _store(spark, [(f"k{i}", str(i), "t", "u") for i in range(50)] + [("kn", None, "t", "u")])
    reqs = spark.createDataFrame([(i, "k7" if i % 4 else f"k{i % 60}") for i in range(4000)] + [(9999, "kn")],
                                 "request_no bigint, row_key string")
    conf = {"spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1"}
    old = {k: spark.conf.get(k, None) for k in conf}
    try:
        for k, v in conf.items():
            spark.conf.set(k, v)
        got = {r["request_no"]: (r["datas"], r["found"]) for r in K.lookup_keys(reqs, store).collect()}
        missing = {r["request_no"] for r in K.missing_keys(reqs, store).collect()}
    finally:
        for k, v in old.items():
            if v is None:
                spark.conf.unset(k)
            else:
                spark.conf.set(k, v)
    assert len(got) == 4001
    assert all(got[i] == ("7", True) for i in range(4000) if i % 4)
    assert got[9999] == (None, False) and 9999 in missing
    assert missing == {9999} | {i for i in range(4000) if i % 4 == 0 and i % 60 >= 50}
