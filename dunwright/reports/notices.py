"""Reports on previously sent notices and letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.dates import date_in_month
from dunwright.functions.keys import accounts_of_key
from dunwright.functions.numbers import read_integer
from dunwright.operators.keyed import union_all
from dunwright.operators.notices import drop_header_rows
from dunwright.operators.suppression import get_dated_letters

# Day of the month on which notices in the NCOR text feed are issued.
NCOR_ISSUE_DAY = 20


def compute_feed_overlap(bpf: DataFrame, ncor: DataFrame) -> DataFrame:
    """Count the contracts notified each month by one feed only, by both feeds, and for the first time."""
    contract_key = read_integer(F.col("contract_key")).alias("contract")
    notices = union_all(
        bpf.filter("actioned = 1").select(
            contract_key, "notice_month", F.lit(True).alias("is_bpf")
        ),
        drop_header_rows(ncor).select(
            contract_key, "notice_month", F.lit(False).alias("is_bpf")
        ),
    )
    contract_months = (
        notices.dropna()
        .groupBy("contract", "notice_month")
        .agg(
            F.expr("bool_or(is_bpf) AS in_bpf"),
            F.expr("bool_or(NOT is_bpf) AS in_ncor"),
        )
        .withColumn(
            "first_month", F.min("notice_month").over(Window.partitionBy("contract"))
        )
    )
    monthly_counts = contract_months.groupBy("notice_month").agg(
        F.expr("count_if(NOT in_ncor) AS bpf_only"),
        F.expr("count_if(NOT in_bpf) AS ncor_only"),
        F.expr("count_if(in_bpf AND in_ncor) AS both_feeds"),
        F.expr("count_if(notice_month = first_month) AS first_time"),
    )
    # The unpartitioned window is safe because there is only one row per month.
    return monthly_counts.withColumn(
        "reached", F.sum("first_time").over(Window.orderBy("notice_month"))
    )


def find_cooldown_violations(
    sent_letters: DataFrame,
    ncor: DataFrame,
    cooldown_days: int = 30,
    config: CampaignConfig = DEFAULT,
) -> DataFrame:
    """Find letters sent less than `cooldown_days` after a notice or another letter for the same account.

    Letters and notices are aggregated to one row per account and day. This bounds each window partition by
    the number of days and avoids joining each letter to every earlier notice.
    """
    letters = get_dated_letters(sent_letters).selectExpr(
        "account_no", "sent_date AS day", "true AS is_letter"
    )
    dated_notices = ncor.select(
        read_integer(F.col("contract_key")).alias("key"),
        date_in_month(F.col("notice_month"), F.lit(NCOR_ISSUE_DAY)).alias("day"),
    )
    notices = dated_notices.filter("day IS NOT NULL").select(
        F.explode(accounts_of_key(F.col("key"), config)).alias("account_no"),
        "day",
        F.lit(False).alias("is_letter"),
    )
    account_days = (
        union_all(letters, notices)
        .groupBy("account_no", "day")
        .agg(
            F.expr("bool_or(is_letter) AS has_letter"),
            F.expr("bool_or(NOT is_letter) AS has_notice"),
        )
    )
    account_window = Window.partitionBy("account_no").orderBy("day")
    same_day_notice = F.col("has_notice")
    follows_letter = ~same_day_notice & F.lag("has_letter").over(account_window)
    return (
        account_days.withColumns(
            {
                "previous_date": F.when(same_day_notice, F.col("day")).otherwise(
                    F.lag("day").over(account_window)
                ),
                "previous_kind": F.when(follows_letter, "letter").otherwise("notice"),
            }
        )
        .withColumn("gap_days", F.datediff("day", "previous_date"))
        .filter(F.col("has_letter") & (F.col("gap_days") < cooldown_days))
        .selectExpr(
            "account_no",
            "day AS sent_date",
            "previous_date",
            "previous_kind",
            "gap_days",
        )
    )
