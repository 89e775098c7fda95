"""Last-touch attribution of payments to letters."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dunwright.operators.payments import REACH_DAYS, deduplicate_payments
from dunwright.operators.suppression import get_dated_letters
from dunwright.operators.timeline import join_in_period


def payment_attribution(
    payments_df: DataFrame, letters_df: DataFrame, window_days: int = REACH_DAYS
) -> DataFrame:
    """Return every payment with the latest letter sent to its account in the preceding `window_days`, if any.

    A letter's attribution window ends before the next one begins, so each payment matches at most one letter
    and the payments of a high-volume account never need to be shuffled to a single partition.
    """
    next_sent_date = F.lead("sent_date").over(
        Window.partitionBy("account_no").orderBy("sent_date")
    )
    window_end = F.least(
        F.date_add("sent_date", window_days), F.date_sub(next_sent_date, 1)
    )
    windows_df = (
        get_dated_letters(letters_df).distinct().withColumn("last_day", window_end)
    )
    deduped_df = deduplicate_payments(payments_df)
    bound_cols = ("sent_date", "last_day")
    joined_df = join_in_period(
        deduped_df,
        windows_df,
        "account_no",
        "pay_date",
        bound_cols,
        window_days + 1,
        "left",
    )
    return joined_df.selectExpr(
        *deduped_df.columns,
        "sent_date AS letter_date",
        "datediff(pay_date, sent_date) AS days_after",
    )
