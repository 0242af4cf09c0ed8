import time

import pytest

from tallyhouse.session import run_concurrently, summarize_error


def test_run_concurrently_preserves_order_and_inherits_local_properties(spark):
    sc = spark.sparkContext
    sc.setLocalProperty("team", "data")
    results = run_concurrently(
        spark, lambda item: (item, sc.getLocalProperty("team")), range(30)
    )
    assert results == [(item, "data") for item in range(30)]
    assert not sc.getJobTags()


def test_run_concurrently_cancels_other_jobs_on_first_error(spark):
    def fail():
        time.sleep(0.5)
        raise ValueError("the cause")

    def run_slow_job():
        spark.range(10**11).selectExpr("max(hash(id))").collect()

    start_time = time.monotonic()
    with pytest.raises(ValueError, match="the cause"):
        run_concurrently(spark, lambda job: job(), [run_slow_job, fail])
    assert time.monotonic() - start_time < 30


def test_summarize_error_returns_single_non_empty_line():
    assert summarize_error(ValueError("two\n  lines")) == "two lines"
    assert summarize_error(KeyError()) == "KeyError"
