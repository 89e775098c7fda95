"""Deterministic assignment of customers to treatment and control cohorts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from dunwright.config import BUCKETS, DEFAULT, CampaignConfig
from dunwright.functions.numbers import flag

TREATMENT = "treatment"
CONTROL = "control"


def hash_bucket(root: Column, salt: Column) -> Column:
    """Hash the unpadded tax id root and the campaign salt into a deterministic bucket from 0 to 9999."""
    digest = F.md5(F.concat(root.cast("string"), salt))
    return (F.conv(F.substring(digest, -8, 8), 16, 10).cast("long") % BUCKETS).cast(
        "int"
    )


def treated_flag(bucket: Column, config: CampaignConfig = DEFAULT) -> Column:
    """Return 1 if the bucket is in the treated range, otherwise 0."""
    return flag(bucket.between(*config.treated_buckets))


def cohort_name(treated: Column) -> Column:
    """Map a treated flag to its cohort name."""
    return F.when(treated == 1, TREATMENT).otherwise(CONTROL)
