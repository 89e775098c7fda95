"""Identity checks on tax IDs and names, to avoid addressing a letter to the wrong person."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.keys import contract_key
from dunwright.functions.numbers import read_integer
from dunwright.functions.tax_ids import (
    ROOT_DIGITS,
    complete_tax_id,
    normal_tax_id,
    root_of_tax_id,
)
from dunwright.functions.text import plain_name
from dunwright.operators.keyed import lookup, lookup_all, union_all


def validate_tax_ids(feeds: Mapping[str, DataFrame]) -> DataFrame:
    """Return each table's distinct `tax_id` values with their normalized form and check digit validation result."""
    tax_ids_df = union_all(
        *(
            df.select(F.lit(name).alias("table_name"), "tax_id")
            for name, df in feeds.items()
        )
    )
    counts_df = (
        tax_ids_df.filter("tax_id IS NOT NULL")
        .groupBy("table_name", "tax_id")
        .agg(F.count("*").alias("row_count"))
    )
    normalized_df = counts_df.withColumn("normal_id", normal_tax_id(F.col("tax_id")))
    status = (
        F.when(F.col("normal_id").isNull(), "malformed")
        .when(F.col("normal_id") == F.col("expected_id"), "valid")
        .otherwise("wrong_digits")
    )
    return (
        normalized_df.withColumn("root", F.substring("normal_id", 1, ROOT_DIGITS))
        .withColumn("expected_id", complete_tax_id(F.col("root")))
        .select(
            "table_name", "tax_id", "normal_id", status.alias("verdict"), "row_count"
        )
    )


def find_notice_identity_mismatches(
    ncor_df: DataFrame, portfolio_df: DataFrame, config: CampaignConfig = DEFAULT
) -> DataFrame:
    """Find NCOR notices that match a contract but identify a taxpayer who has never held it."""
    join_key = contract_key(F.col("account_no"), F.col("product"), config).alias(
        "contract_key"
    )
    holdings_df = portfolio_df.select(join_key, F.col("person_root").alias("root"))
    holders_df = holdings_df.filter(
        "contract_key IS NOT NULL AND root IS NOT NULL"
    ).distinct()
    notice_counts_df = ncor_df.groupBy(
        read_integer(F.col("contract_key")).alias("contract_key"),
        root_of_tax_id(F.col("tax_id")).alias("root"),
    ).agg(F.count("*").alias("notices"))
    unmatched_df = notice_counts_df.filter("root IS NOT NULL").join(
        holders_df, ["contract_key", "root"], "left_anti"
    )
    holder_summary_df = holders_df.groupBy("contract_key").agg(
        F.count("*").alias("holders"), F.min("root").alias("least_holder")
    )
    return lookup(
        unmatched_df, holder_summary_df, ["contract_key"], "inner"
    ).selectExpr(
        "contract_key", "root AS notice_root", "holders", "least_holder", "notices"
    )


def compare_notice_names(bpf_df: DataFrame, ncor_df: DataFrame) -> DataFrame:
    """Compute the edit distance and similarity of every distinct pair of BPF and NCOR names for each contract."""
    return (
        lookup_all(
            _get_normalized_names(bpf_df, "bpf_name"),
            _get_normalized_names(ncor_df, "ncor_name"),
            ["contract_key"],
            "inner",
        )
        .selectExpr(
            "*",
            "if(bpf_name = ncor_name, 0, levenshtein(bpf_name, ncor_name)) AS distance",
        )
        .selectExpr(
            "*",
            "1 - distance / greatest(length(bpf_name), length(ncor_name)) AS similarity",
        )
    )


def _get_normalized_names(feed_df: DataFrame, output_col: str) -> DataFrame:
    join_key = read_integer(F.col("contract_key")).alias("contract_key")
    names_df = feed_df.select(
        join_key, plain_name(F.col("debtor_name")).alias(output_col)
    )
    return names_df.filter(
        f"contract_key IS NOT NULL AND {output_col} <> ''"
    ).distinct()
