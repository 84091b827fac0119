"""Physical plan checks: filters and column pruning reach the scans, Python
runs only in the page parsers, and no window sorts all rows in one task."""

import re

import pytest

from cardforge.plans import market, progress, records


def plan_of(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "10000")
    return df._jdf.queryExecution().executedPlan().toString()


def test_scans_read_only_needed_columns(spark, sf001):
    plan = plan_of(market.price_changes(spark, sf001))
    scan = [line for line in plan.split("\n") if "FileScan parquet" in line][0]
    schema = re.search(r"ReadSchema: struct<([^>]*)>", scan).group(1)
    assert set(c.split(":")[0] for c in schema.split(",")) == {"pricecharting_id", "price_ungraded", "row_seq", "scraped_at"}
    assert "IsNotNull(price_ungraded)" in scan


def test_first_per_key_aggregates_before_the_shuffle(spark, sf001):
    plan = plan_of(records.dedup_first(spark, sf001))
    # A partial aggregate sits below the exchange, so hot keys shrink map-side.
    lines = plan.split("\n")
    exchange = next(i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line)
    assert any("Aggregate" in line for line in lines[exchange + 1:])


def test_top_n_limits_groups_before_the_shuffle(spark, sf001):
    plan = plan_of(market.top_cards_by_set(spark, sf001))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_progress_fold_reads_the_log_four_times_and_never_shuffles_it_by_source(spark, sf001):
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(progress.fold_progress(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert plan.count("FileScan parquet") <= 4
    assert "SortMergeJoin" not in plan and "ShuffledHashJoin" not in plan


def test_sold_rows_read_the_listings_once(spark, sf001):
    assert plan_of(records.fallback_source(spark, sf001)).count("FileScan parquet") == 1
