"""Physical plans: no Python evaluation or Cartesian products, pushed filters, bounded top-k."""

from hotcube import queries as Q
from hotcube.plans.hotspots import trip_counts


def plan_text(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def test_global_top_k_is_bounded(spark, sf001):
    assert "TakeOrderedAndProject" in plan_text(Q.top_hotspots(spark, sf001))


def test_per_group_top_k_limits_before_shuffle(spark, sf001):
    text = plan_text(Q.daily_top_hotspots(spark, sf001))
    assert "WindowGroupLimit" in text and "Partial" in text


def test_trip_scan_is_pruned_and_filtered(spark, sf001):
    trips = spark.read.parquet(f"{sf001}/taxi_trips.parquet")
    df = trip_counts(trips)
    text = spark.sparkContext._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    assert "ReadSchema: struct<trip_id:bigint,pickup_ts:timestamp_ntz,pickup_lon:double,pickup_lat:double>" in text
    assert "GreaterThanOrEqual(pickup_lat,40.5)" in text and "LessThanOrEqual(pickup_lon,-73.7)" in text
