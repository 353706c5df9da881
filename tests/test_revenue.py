"""Revenue jobs on hand-built order lines."""

import math

from plinth.plans import revenue as R
from plinth.sources.revenue import revenue_rejects
from tests.conftest import lines_df

# Made-up order lines for the tests, including malformed ones.
ORDERS = [
    "c0,month,c2,device,revenue,c5,c6,c7,c8",
    "1,Jan,x,phone,10,x,x,x,x",
    "2,Jan,x,phone,15,x,x,x,x,extra",
    "3,Jan,x,tablet,-2.5,x,x,x,x",
    "4,Feb,x,phone,1e2,x,x,x,x",
    "5,Feb,x,phone,n/a,x,x,x,x",
    "6,Feb,x,phone,7,x,x,x,",
]


def test_avg_revenue_small_batch(spark):
    got = {(r["month"], r["device"]): r["avg_revenue"] for r in R.avg_revenue(lines_df(spark, ORDERS)).collect()}
    assert got == {("Feb", "phone"): 100.0, ("Jan", "phone"): 12.5, ("Jan", "tablet"): -2.5}


def test_rejects_reasons(spark):
    got = {r["line"]: r["reason"] for r in revenue_rejects(lines_df(spark, ORDERS)).collect()}
    assert got == {ORDERS[0]: "revenue", ORDERS[5]: "revenue", ORDERS[6]: "fields"}


def test_number_forms_and_exact_groups(spark):
    rows = [f"{i},2019-01,u,{dev},{rev},x,x,x,x" for i, (dev, rev) in enumerate([
        ("phone", " 12.5 "), ("phone", "+.5"), ("phone", "5."), ("Phone", "1E1"), (" phone", "-1"),
        ("", "2"), ("phone", "$12.00"), ("phone", "12.5.1"), ("phone", "inf"), ("phone", "-"),
        ("phone", "1,5")])]
    got = {(r["device"]): r["avg_revenue"] for r in R.avg_revenue(lines_df(spark, rows)).collect()}
    # "1,5" adds a field, so field 4 of that line is "1".
    assert got == {"phone": (12.5 + 0.5 + 5.0 + 1.0) / 4, "Phone": 10.0, " phone": -1.0, "": 2.0}


def test_nan_makes_mean_nan_and_summary(spark):
    rows = ["1,m,u,d,NaN,x,x,x,x", "2,m,u,d,-3,x,x,x,x", "3,m,u,e,Infinity,x,x,x,x",
            "4,m,u,e,-2,x,x,x,x"]
    df = lines_df(spark, rows)
    avg = {r["device"]: r["avg_revenue"] for r in R.avg_revenue(df).collect()}
    assert math.isnan(avg["d"]) and avg["e"] == float("inf")
    s = {r["device"]: r for r in R.revenue_summary(df).collect()}
    assert s["d"]["orders"] == 2 and s["d"]["refunds"] == 1 and math.isnan(s["d"]["total_revenue"])
    med = {r["device"]: (r["orders"], r["median_revenue"]) for r in R.revenue_median_approx(df).collect()}
    assert med["d"] == (1, -3.0)


def test_median_within_rank_tolerance(spark, small_dir):
    typed = R.revenue_typed_job(spark, small_dir).collect()
    groups = {}
    for r in typed:
        if not math.isnan(r["revenue"]):
            groups.setdefault((r["month"], r["device"]), []).append(r["revenue"])
    for r in R.revenue_median_approx_job(spark, small_dir).collect():
        values = sorted(groups[(r["month"], r["device"])])
        n = len(values)
        assert r["orders"] == n
        target = math.ceil(n / 2)
        tol = max(1, int(0.01 * n))
        assert r["median_revenue"] in values[max(0, target - 1 - tol): target + tol]


def test_tsv_report(spark, scratch):
    out = f"{scratch}/avg"
    R.write_avg_revenue(R.avg_revenue(lines_df(spark, ORDERS)), out)
    assert [r["value"] for r in spark.read.text(out).collect()] == [
        "Feb\tphone\t100.0", "Jan\tphone\t12.5", "Jan\ttablet\t-2.5"]
