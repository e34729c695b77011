"""Physical plans: pruned scans, pushed filters, no Python in the hot paths."""
from reviewpulse.plans import reviews as R
from reviewpulse.plans import series as PSe
from reviewpulse.streaming.jobs import rate_reviews
from reviewpulse.operators import messages as M


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_scoring_plan_has_no_python(spark, tables):
    model, _ = R.saved_model(spark, tables)
    env = spark.read.parquet(f"{tables}/review_messages.parquet")
    p = plan_of(rate_reviews(M.decode_reviews(env), model))
    assert "EvalPython" not in p and "Exchange" not in p


def test_series_filter_reaches_scan(spark, tables):
    p = plan_of(PSe.select_series(spark, tables, "kafka_log_size", {"env": "lab"}))
    scan = [line for line in p.split("\n") if "FileScan parquet" in line][0]
    assert "PushedFilters: [IsNotNull(metric), EqualTo(metric,kafka_log_size)" in scan
