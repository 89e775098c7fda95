"""Build a queue of accounts that are ready for a letter from the streaming notice feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dunwright.config import DEFAULT, CampaignConfig
from dunwright.functions.keys import contract_key
from dunwright.operators.eligibility import filter_snapshot
from dunwright.operators.notices import BPF_KEY, get_actioned_notices
from dunwright.operators.suppression import exclude_mailed_accounts
from dunwright.operators.upserts import append_batch
from dunwright.session import collect_small, materialize
from dunwright.sources.store import StoredTable
from dunwright.streaming.runner import run_batches

NOTICE_KEY_COLUMNS = ["person_root", "account_no", "notice_month"]
# `notice_keys` is 2 if the snapshot lists a holder's account as both a card and another product, otherwise 1.
QUEUE_SCHEMA = (
    "person_root bigint, account_no bigint, notice_month int, notice_keys int"
)

# Number of hash buckets. Unmailed accounts are stored sorted by bucket, so scans skip buckets absent from a batch.
KEY_BUCKETS = 4096


def queue_unsent_notices(
    bpf_stream: DataFrame,
    portfolio: DataFrame,
    sent_letters: DataFrame,
    output: str,
    config: CampaignConfig = DEFAULT,
    every: str | None = None,
) -> DataFrame:
    """Queue each notified (holder, account, month) once, if the account is in arrears and has not been mailed.

    `bpf_stream` is deduplicated using streaming state. The other two inputs are static and are joined to each
    other only once. Only a holder-account pair with two notice keys can match again, so those pairs have their
    own queue partition, and the anti-join reads only that partition.
    """
    bucket = F.pmod(F.hash(*BPF_KEY), F.lit(KEY_BUCKETS))
    bucketed_df = _get_unmailed_contract_keys(
        portfolio, sent_letters, config
    ).withColumn("bucket", bucket)
    unmailed_df = materialize(
        bucketed_df.repartition("bucket").sortWithinPartitions("bucket"),
        "unmailed-accounts",
    )
    queue = StoredTable(
        bpf_stream.sparkSession, f"{output}/queue", partition_by="notice_keys"
    ).create(QUEUE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_df.persist()
        try:
            batch_buckets = [
                str(row.bucket)
                for row in collect_small(
                    batch_df.select("bucket").distinct(), "buckets"
                )
            ]
            if queue.progress() != batch_id:
                pruned_df = unmailed_df.filter(
                    f"bucket IN ({', '.join(batch_buckets) or 'NULL'})"
                )
                match_df = (
                    batch_df.join(pruned_df, list(BPF_KEY))
                    .select(*NOTICE_KEY_COLUMNS, "notice_keys")
                    .distinct()
                )
                append_batch(
                    queue,
                    match_df.join(queue.read([2]), NOTICE_KEY_COLUMNS, "left_anti"),
                    batch_id,
                )
        finally:
            batch_df.unpersist()

    notices_df = (
        get_actioned_notices(bpf_stream, config)
        .select(*BPF_KEY, "notice_month")
        .dropna()
        .dropDuplicates()
    )
    run_batches(notices_df.withColumn("bucket", bucket), process_batch, output, every)
    return queue.read().select(*NOTICE_KEY_COLUMNS)


def _get_unmailed_contract_keys(
    portfolio: DataFrame, sent_letters: DataFrame, config: CampaignConfig
) -> DataFrame:
    join_key = contract_key(F.col("account_no"), F.col("product"), config)
    snapshot_df = filter_snapshot(portfolio, config.portfolio_snapshot).dropna(
        subset=["person_root", "account_no"]
    )
    account_keys_df = snapshot_df.groupBy("person_root", "account_no").agg(
        F.collect_set(join_key).alias("keys")
    )
    return exclude_mailed_accounts(account_keys_df, sent_letters).selectExpr(
        "person_root",
        "account_no",
        "size(keys) AS notice_keys",
        "explode(keys) AS contract_key",
    )
