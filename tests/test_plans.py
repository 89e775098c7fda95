"""Check that the physical plans scale to large and skewed tables."""

import re
from collections import Counter

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright import Campaign, Tables
from dunwright.operators.keyed import BANDED_KEYS, lookup, lookup_all, lookup_salted
from dunwright.plans import scenarios
from dunwright.plans.campaign import CAMPAIGN_TABLES
from dunwright.plans.queries import best_email, match_notices, rule_change_impact
from dunwright.reports import queries as reports
from dunwright.session import materialize
from dunwright.sources.store import StoredTable


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def large_tables(configure):
    """Disable automatic broadcast joins to simulate large tables."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.maxMetadataStringLength": 2000,
        }
    )


def test_campaign_scans_each_table_once_and_stays_parallel(spark, sample):
    audience_df = Campaign(Tables(spark, sample)).audience()
    audience_df.collect()
    plan = get_executed_plan(audience_df).partition("== Initial Plan ==")[0]
    assert sorted(re.findall(r"/(\w+)\.parquet", plan)) == sorted(CAMPAIGN_TABLES)
    for operator in (
        "Window",
        "SinglePartition",
        "Broadcast",
        "CartesianProduct",
        "Python",
    ):
        assert operator not in plan
    assert (
        "EqualTo(snapshot_day,20260109)" in plan
        and plan.count("EqualTo(snapshot_day,20260115)") == 2
    )
    assert "managed_balance" not in plan and "billing_city" not in plan
    assert len(re.findall(r"- Exchange ", plan)) <= 24
    assert "IsNotNull(customer_key)" in next(
        line for line in plan.splitlines() if "/contracts.parquet" in line
    )


def test_scenarios_share_table_scans(spark, sample, monkeypatch):
    scan_counts = Counter()

    def count_scans_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
        arrow_table = df.toArrow()
        scan_counts.update(
            re.findall(
                r"/(\w+)\.parquet",
                get_executed_plan(df).partition("== Initial Plan ==")[0],
            )
        )
        return materialize(spark.createDataFrame(arrow_table, df.schema), purpose)

    monkeypatch.setattr(scenarios, "materialize", count_scans_and_materialize)
    rule_change_impact(
        spark,
        sample,
        scenarios={rule: {"waived_tests": [rule]} for rule in ("days", "writeoff")},
    )
    tables = (
        "portfolio",
        "contracts",
        "customers",
        "notices_bpf",
        "notices_ncor",
        "sent_letters",
    )
    assert scan_counts == dict.fromkeys(tables, 1)


def test_best_email_scans_emails_twice(spark, sample):
    assert get_executed_plan(best_email(spark, sample)).count("/emails.parquet") == 2


def test_match_notices_shuffles_debts_once_for_addresses_and_once_per_feed(
    spark, sample
):
    matches_df = match_notices(spark, sample)
    matches_df.collect()
    plan = get_executed_plan(matches_df).partition("== Initial Plan ==")[0]
    shuffles = re.findall(r"- Exchange .*", plan)
    assert (
        len(shuffles) <= 27
        and sum("REPARTITION_BY_NUM" in shuffle for shuffle in shuffles) <= 1
    )
    assert plan.count("- BroadcastExchange ") <= plan.count(
        f"TakeOrderedAndProject(limit={BANDED_KEYS},"
    )


def test_snapshot_read_uses_partition_pruning(spark, sample, output):
    StoredTable(spark, output, partition_by="snapshot_day").replace(
        Tables(spark, sample)["portfolio"]
    )
    plan = get_executed_plan(
        Campaign(
            Tables(spark, sample, {"portfolio": f"stored:{output}"})
        ).eligible_contracts()
    )
    assert re.search(r"PartitionFilters: \[[^]]*snapshot_day#\d+ = 20260109", plan)


@pytest.fixture
def lopsided(spark, configure) -> DataFrame:
    """Return a DataFrame with a third of its rows on one key, and lower the AQE thresholds so it counts as skewed."""
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": 32,
        }
    )
    return spark.range(100_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )


def test_lookup_splits_hot_key_regardless_of_downstream_operators(lopsided):
    min_df, max_df = (
        lopsided.groupBy("key").agg(agg_func("value").alias(agg_func.__name__))
        for agg_func in (F.min, F.max)
    )
    joined_df = lookup(lookup(lopsided, min_df, ["key"]), max_df, ["key"])
    joined_df.collect()
    assert get_executed_plan(joined_df).count("skew=true") == 2

    deduplicated_df = lookup(lopsided, min_df, ["key"], "left_semi").distinct()
    deduplicated_df.collect()
    assert "skew=true" in get_executed_plan(deduplicated_df)


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_lookup_splits_hot_key_when_lookup_table_is_empty(lopsided, how):
    empty_df = lopsided.groupBy("key").count().filter("count = 0")
    rows = (
        lookup(lopsided, empty_df, ["key"], how)
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    hot_key_counts = Counter(row.task for row in rows if row.key == 0)
    assert max(hot_key_counts.values()) < hot_key_counts.total() / 4


def test_salted_lookup_splits_hot_key_without_aqe(lopsided, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    key_counts_df = lopsided.groupBy("key").count()
    joined_df = lookup_salted(
        lopsided, key_counts_df, "key", key_counts_df, total=100_000
    )
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id())
        .agg(F.count("count"))
        .collect()
    ]
    assert sum(partition_sizes) == 100_000 and max(partition_sizes) < 10_000


def test_null_join_keys_are_filtered_at_scan(spark, sample):
    joined_df = lookup_all(
        spark.range(5).toDF("account_no"),
        Tables(spark, sample)["cap_vq"],
        ["account_no"],
    )
    scans = [
        line for line in get_executed_plan(joined_df).splitlines() if "FileScan" in line
    ]
    assert scans and all(
        "IsNotNull(account_no)" in scan and "/cap_vq.parquet" in scan for scan in scans
    )


def test_key_skewed_on_both_sides_is_joined_across_partitions(spark, configure):
    configure({"spark.sql.shuffle.partitions": 32})
    df, lookup_df = (
        spark.range(n).selectExpr("if(id % 5 = 0, 0, id) AS key", f"id AS id{n}")
        for n in (2000, 15_000)
    )
    joined_df = lookup_all(df, lookup_df, ["key"])
    partition_sizes = [
        count
        for _, count in joined_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert (
        sum(partition_sizes) == 400 * 3000 + 1600
        and max(partition_sizes) < sum(partition_sizes) / 10
    )


@pytest.mark.parametrize("matches", [3, 300], ids=["few matches", "crowded table"])
def test_single_lookup_spreads_hot_key_matches_across_partitions(
    spark, lopsided, matches
):
    lookup_df = spark.range(matches).selectExpr("0L AS key", "id")
    joined_df = lookup_all(lopsided, lookup_df, ["key"], use_all_tasks=False)
    partition_stats_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("id").alias("pairs"), F.max("value")
    )
    match_counts = [row.pairs for row in partition_stats_df.collect()]
    assert (
        sum(match_counts) == 33_334 * matches
        and max(match_counts) < sum(match_counts) / 4
    )


def test_skewed_account_does_not_cause_join_explosion(spark, sample):
    tables = Tables(spark, sample)
    hot_key = F.lit(7).cast("long")
    skewed_tables = {
        "portfolio": tables["portfolio"].withColumns(
            {"account_no": hot_key, "product_code": hot_key}
        ),
        "contracts": tables["contracts"].withColumns(
            {"contract_no": F.lit("70000"), "product_code": F.lit("7")}
        ),
        "notices_ncor": tables["notices_ncor"].withColumn(
            "contract_key", F.lit("70000")
        ),
    }
    campaign = Campaign(Tables(spark, sample, skewed_tables))
    assert 0 < campaign.candidates().count() <= 2 * campaign.holdings().count()


@pytest.mark.parametrize("report", [reports.top_debtors, reports.audit_sample])
def test_top_n_applies_partial_group_limit_before_shuffle(spark, sample, report):
    assert re.search(
        r"WindowGroupLimit .* Partial", get_executed_plan(report(spark, sample))
    )
