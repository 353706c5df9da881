"""Physical plan checks: filters and columns reach the scan, per-group limits
run before the shuffle, and only the CRC-32C checksum leaves the JVM."""

import contextlib
import io

import pytest

from plinth.plans import integrity, keyed, revenue, trending, validation
from plinth.sources.lines import load_lines


def plan(df):
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas",
                "PythonUDF", "pythonUDF")


@pytest.mark.parametrize("table, function", [
    ("trend_lines", trending.category_reach), ("trend_lines", trending.controversial_top_k),
    ("revenue_lines", revenue.avg_revenue), ("text_lines", integrity.split_profile)])
def test_no_python_evaluation_over_lines(spark, small_dir, table, function):
    text = plan(function(load_lines(spark, small_dir, table)))
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [
    trending.dislike_growth_job, trending.trending_daily_videos_job, revenue.revenue_summary_job,
    keyed.sensor_batch_latest_job, keyed.lookup_keys_job, keyed.missing_keys_job,
    integrity.split_profile_job, integrity.longest_line_per_file_job,
    integrity.file_checksums_crc32_job, integrity.duplicate_files_job, validation.rejects_summary_job,
])
def test_no_python_evaluation(spark, small_dir, job):
    text = plan(job(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_crc32c_runs_as_arrow_batches(spark, small_dir):
    assert "ArrowEvalPython" in plan(integrity.file_checksums_job(spark, small_dir))


def test_range_scan_is_pushed_into_parquet(spark, small_dir):
    text = plan(keyed.store_range_scan_job(spark, small_dir))
    assert "PushedFilters" in text and "GreaterThanOrEqual(row_key,0001000)" in text
    assert "LessThan(row_key,0002000)" in text


def test_lookup_reads_only_requested_cells(spark, small_dir):
    text = plan(keyed.missing_keys_job(spark, small_dir))
    store_schema = [line for line in text.splitlines() if "ReadSchema" in line and "datas" in line]
    assert store_schema and all("types" not in line and "units" not in line for line in store_schema)


def test_trending_scan_reads_only_the_line(spark, small_dir):
    text = plan(trending.category_reach(load_lines(spark, small_dir, "trend_lines")))
    schemas = [line for line in text.splitlines() if "ReadSchema" in line]
    assert schemas and all("path" not in line and "offset" not in line for line in schemas)


def test_first_two_are_limited_before_the_shuffle(spark, small_dir):
    text = plan(trending.dislike_growth_job(spark, small_dir))
    assert "WindowGroupLimit" in text
    assert "Partial" in text


def test_top10_is_a_take_ordered(spark, small_dir):
    assert "TakeOrderedAndProject" in plan(trending.controversial_top_k(load_lines(spark, small_dir, "trend_lines")))


def test_sequential_reads_prune_the_scan_to_the_key_range(spark, small_dir):
    text = plan(keyed.sequential_key_reads_job(spark, small_dir))
    assert "GreaterThanOrEqual(row_key,A00000001)" in text
    assert "LessThanOrEqual(row_key,A00100000)" in text
