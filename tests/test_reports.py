"""Written reports: what lies in the folder is what the job returns, and a folder is never overwritten."""

import os

import pytest

from plinth.plans import integrity, keyed, revenue, trending, vectors
from plinth.sources.lines import load_lines, read_text_lines
from tests.conftest import lines_df


@pytest.mark.parametrize("report, table", [
    (trending.category_reach_report, "trend_lines"), (trending.controversial_report, "trend_lines"),
    (integrity.suspect_split_report, "text_lines"), (revenue.avg_revenue_report, "revenue_lines")])
def test_written_lines_are_returned_and_kept(spark, small_dir, scratch, report, table):
    lines = load_lines(spark, small_dir, table)
    path = os.path.join(scratch, "report")
    got = sorted(r["line"] for r in report(lines, path).collect())
    written = sorted(r["value"] for r in spark.read.option("lineSep", "\n").text(path).collect())
    assert got and got == written
    with pytest.raises(Exception, match="exist"):
        report(lines, path)


@pytest.mark.parametrize("job", [
    trending.category_reach_job, trending.controversial_top10_job, trending.controversial_top10_positive_job,
    revenue.avg_revenue_job, integrity.suspect_splits_job, keyed.import_key_manifest_job])
def test_jobs_leave_a_report_beside_their_table(spark, small_dir, job):
    table = job(spark, small_dir)
    folder = os.path.dirname(os.path.dirname(table.inputFiles()[0]))
    assert folder.count("plinth-work") == 1
    assert spark.read.option("lineSep", "\n").text(f"{folder}/report").count() == table.count() > 0


@pytest.mark.parametrize("job", [
    trending.trending_typed_job, trending.trending_dedup_job, revenue.revenue_typed_job, keyed.sensor_typed_job])
def test_jobs_return_the_table_they_wrote(spark, small_dir, job):
    assert all("plinth-work" in name for name in job(spark, small_dir).inputFiles())


def test_vector_table_comes_with_its_count_and_rejects(spark, scratch):
    lines_df(spark, ["1 2 3", "1 2 3\r", "4 5 6"]).write.parquet(f"{scratch}/vector_lines.parquet")
    table = vectors.prepare_vectors_job(spark, scratch)
    folder = os.path.dirname(os.path.dirname(table.inputFiles()[0]))
    assert spark.read.parquet(f"{folder}/count").first()["written"] == table.count() == 2
    assert spark.read.parquet(f"{folder}/rejects").count() == 1


def test_loaded_table_holds_every_distinct_record(spark, scratch):
    record = "v,18.01.02,1,M,t,1,2,3,4,false,false,US"
    lines = lines_df(spark, ["video_id" + record[1:], record, record, "short,line", record.replace("v,", "w,")])
    got = trending.trending_load(lines, f"{scratch}/load").first()
    assert tuple(got)[1:] == (5, 1, 1, 1, 2)
    assert spark.read.parquet(f"{scratch}/load/records").count() == 2
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/load/rejects").collect()] == ["short,line"]


def test_keys_are_read_back_in_file_order(spark, scratch):
    # Made-up keys: a carriage return ends a line, other white space belongs to the key.
    for name, text in [("readback-2.txt", "a\r\n\nb \n"), ("readback-10.txt", "b\na\n")]:
        with open(os.path.join(scratch, name), "w", newline="") as f:
            f.write(text)
    store = spark.createDataFrame([("a", "1"), ("b", None)], "row_key string, datas string")
    got = sorted(tuple(r) for r in keyed.read_back(read_text_lines(spark, scratch), store).collect())
    assert got == [(0, "b", None), (1, "a", "1"), (2, "a", "1"), (3, "", None), (4, "b ", None)]
