"""Heavy-hitter detection for finding placeholder IDs and contacts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The column in each table that source systems are known to populate with placeholders.
MONITORED_COLUMNS = {
    "portfolio": "person_root",
    "phones": "phone",
    "emails": "email",
    "cap_vq": "account_no",
    "notices_bpf": "person_root",
}


def find_frequent_values(
    df: DataFrame, column: str, min_share: float = 0.01
) -> DataFrame:
    """Return every value found in at least `min_share` of a column's non-null rows, and none below half that share.

    Builds a frequent-items sketch in a single pass, without shuffling raw values. The count error is at most
    about 3.5 * n / `max_items_tracked` for n rows. The sketch is sized to keep the error within a quarter
    of `min_share`, and results are filtered at three quarters of `min_share`.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = math.ceil(14 / min_share)
    sketch = df.filter(F.col(column).isNotNull()).agg(
        F.count("*").alias("filled_rows"),
        F.expr(f"approx_top_k({column}, {top_k}, {max_items_tracked}) AS frequent"),
    )
    return (
        sketch.select("filled_rows", F.inline("frequent"))
        .filter(F.col("count") >= 0.75 * min_share * F.col("filled_rows"))
        .selectExpr("string(item) AS key_value", "filled_rows", "count AS approx_rows")
    )
