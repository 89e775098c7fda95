"""Evaluate the models on held-out accounts and data not used in training."""

from collections import Counter, defaultdict
from math import comb

import numpy as np
import pytest
from pyspark.sql import functions as F

from dunwright import CampaignConfig, StoredTable, Tables
from dunwright.functions.expected_sql import (
    CONTRACT_KEY,
    PAY_DATE,
    VQ_BREACH_FLAG,
    try_cast_integer,
)
from dunwright.models import logistic, queries
from dunwright.models.linkage import link_debtors
from dunwright.models.segments import SegmentModel
from dunwright.models.uplift import UpliftModel, build_uplift_examples
from dunwright.session import create_small_dataframe
from tests.building import make_dataframe, parse_utc_timestamp
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows

DAYS_OVERDUE_SQL = """
    SELECT account_no, coalesce(max(days_overdue), 0) AS days FROM portfolio
    WHERE snapshot_day = 20260109 AND account_no IS NOT NULL GROUP BY ALL
"""

PAID_LABELS_SQL = f"""
    SELECT account_no, account_no % 5 = 0, (count(*) FILTER (amount > 0 AND {PAY_DATE} BETWEEN '2026-01-16'
        AND '2026-03-16') > 0)::INT
    FROM ({DAYS_OVERDUE_SQL}) LEFT JOIN payments USING (account_no) GROUP BY account_no
"""

BREACH_LABELS_SQL = f"""
    SELECT account_no, account_no % 5 = 0, max(breach) FILTER (load_date > '2026-01-09')
    FROM ({DAYS_OVERDUE_SQL}) JOIN (SELECT *, {VQ_BREACH_FLAG} AS breach FROM cap_vq) USING (account_no) GROUP BY account_no
    HAVING first(breach ORDER BY load_date DESC, breach DESC) FILTER (load_date <= '2026-01-09') = 0
"""


def auc(scores, labels) -> float:
    scores = np.array(scores)
    labels = np.array(labels)
    return (np.sign(scores[labels == 1, None] - scores[labels == 0]).mean() + 1) / 2


def collect_holdout_columns(scored_df, data_dir):
    """Return the labels, scores and days overdue of the labelled holdout accounts."""
    days_overdue = dict(fetch_sql_rows(data_dir, DAYS_OVERDUE_SQL))
    rows = [row for row in scored_df.collect() if row.held_out and row[2] is not None]
    return np.array(
        [(label, score, days_overdue[account]) for account, _, label, score in rows]
    ).T


@pytest.mark.parametrize(
    ("model", "labels"),
    [
        (queries.payment_propensity, PAID_LABELS_SQL),
        (queries.cap_breach_risk, BREACH_LABELS_SQL),
    ],
    ids=["payment", "breach"],
)
def test_every_account_has_expected_label_and_valid_probability(
    spark, any_tables, model, labels
):
    scored_rows = model(spark, any_tables).collect()
    assert_same_rows(
        [row[:3] for row in scored_rows], fetch_sql_rows(any_tables, labels)
    )
    assert all(0 <= row.score <= 1 for row in scored_rows)


def test_propensity_is_calibrated_and_beats_days_overdue_baseline(
    spark, large_sample, output
):
    paid, scores, days = collect_holdout_columns(
        queries.payment_propensity(spark, large_sample, output=output), large_sample
    )
    assert scores.mean() == pytest.approx(paid.mean(), abs=0.04)
    assert auc(scores, paid) > auc(-days, paid)
    metrics = StoredTable(spark, f"{output}/quality").read().first()
    assert tuple(metrics) == pytest.approx(
        (len(paid), paid.mean(), scores.mean(), auc(scores, paid)), abs=1e-3
    )


def test_breach_risk_auc_is_comparable_to_days_overdue_baseline(spark, large_sample):
    breached, scores, days = collect_holdout_columns(
        queries.cap_breach_risk(spark, large_sample), large_sample
    )
    assert auc(scores, breached) >= auc(days, breached) - 0.03


def test_holdout_outcomes_and_later_snapshots_do_not_leak_into_scores(spark, sample):
    portfolio_df, payments_df = Tables(spark, sample).open(["portfolio", "payments"])
    is_holdout_outcome = (F.col("account_no") % 5 == 0) & (
        F.col("booked_at") >= F.lit(parse_utc_timestamp("2026-01-16"))
    )
    filtered_tables = {
        "portfolio": portfolio_df.filter("snapshot_day <= 20260109"),
        "payments": payments_df.filter(~is_holdout_outcome),
    }
    full_df, filtered_df = (
        queries.payment_propensity(spark, source)
        for source in (sample, Tables(spark, locations=filtered_tables))
    )
    assert collect_sorted_rows(
        filtered_df.filter("held_out").select("paid").distinct()
    ) == [(0,)]
    assert collect_sorted_rows(
        filtered_df, "account_no", "score"
    ) == collect_sorted_rows(full_df, "account_no", "score")


def test_saved_model_scores_later_snapshot_without_refitting(spark, sample, output):
    queries.cap_breach_risk(spark, sample, output=output)
    model_dirs = StoredTable(spark, f"{output}/model").folders()
    scored_df = queries.cap_breach_risk(
        spark,
        sample,
        CampaignConfig(portfolio_snapshot=20260309),
        output,
        score_only=True,
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == scored_df.count() > 0
    assert StoredTable(spark, f"{output}/model").folders() == model_dirs


def test_single_class_training_data_yields_smoothed_base_rate(spark, output):
    features = {"x": F.col("id")}
    logistic.fit_and_save(
        spark.range(8).withColumn("y", F.lit(0)), features, "y", output
    )
    weights = logistic.load_weights(spark, output)
    assert spark.range(1).select(
        logistic.predict_probability(weights, features)
    ).first()[0] == pytest.approx(0.1)
    with pytest.raises(ValueError, match="other features"):
        logistic.predict_probability(weights, {"z": F.col("id")})


def test_uplift_model_recovers_treatment_effect_by_subgroup(spark, output):
    # Synthetic experiment: the base payment rate is 20%, and the letter adds 30 percentage points for those with a phone.
    rng, size = np.random.default_rng(0), 20_000
    treated, has_phone = (rng.random((2, size)) < [[0.2], [0.5]]).astype(int).tolist()
    member_rows = [
        (
            str(n),
            n,
            treated[n],
            1e5,
            None if n % 50 == 0 else 90 + n % 200,
            has_phone[n],
            1,
        )
        for n in range(size)
    ]
    members_df = create_small_dataframe(
        spark,
        member_rows,
        "tax_id string, account_no bigint, treated int, debt double, age_days int, has_phone int, has_email int",
    )
    payers = [
        n for n in range(size) if rng.random() < 0.2 + 0.3 * treated[n] * has_phone[n]
    ]
    payments_df = make_dataframe(
        spark,
        "payments",
        [
            (
                n,
                n,
                5,
                None,
                parse_utc_timestamp("2026-02-01"),
                parse_utc_timestamp("2026-02-01"),
            )
            for n in payers
        ],
    )

    examples_df = build_uplift_examples(members_df, payments_df)
    UpliftModel().fit(examples_df, output)
    holdout_rows = UpliftModel().score(examples_df, output).filter("held_out").collect()
    for phone_flag, effect in ((1, 0.3), (0, 0.0)):
        predicted = [
            row.uplift
            for row in holdout_rows
            if has_phone[row.account_no] == phone_flag
        ]
        assert np.mean(predicted) == pytest.approx(effect, abs=0.04)
    uplift_by_tier = dict(
        collect_sorted_rows(
            StoredTable(spark, f"{output}/quality").read(), "tier", "observed_uplift"
        )
    )
    assert uplift_by_tier[1] > 0.2 > 0.1 > uplift_by_tier[4]


def test_uplift_model_scores_every_member(spark, any_tables):
    scored_rows = queries.letter_uplift_model(spark, any_tables).collect()
    assert all(
        0 < row.chance_without < 1 and 0 < row.chance_with_letter < 1
        for row in scored_rows
    )


def squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def reference_kmeans_cost(points: np.ndarray, seed: int) -> float:
    centroids = np.random.default_rng(seed).choice(points, 6, replace=False)
    for _ in range(100):
        assignments = squared_distances(points, centroids).argmin(axis=1)
        centroids = np.array(
            [
                points[assignments == segment].mean(axis=0)
                for segment in np.unique(assignments)
            ]
        )
    return squared_distances(points, centroids).min(axis=1).sum()


@pytest.mark.parametrize("tables", ["sample", "large_sample"])
def test_segment_cost_is_comparable_to_reference_kmeans(spark, request, tables):
    debtors = queries.debtor_segments(spark, request.getfixturevalue(tables)).collect()
    log_features = np.log(np.array([row[1:4] for row in debtors], dtype=float))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assignments = np.array([row.segment for row in debtors])
    distances = squared_distances(
        points,
        np.array([points[assignments == segment].mean(axis=0) for segment in range(6)]),
    )
    assert np.mean(distances.argmin(axis=1) == assignments) >= 0.98
    cost = distances[np.arange(len(points)), assignments].sum()
    assert cost <= 1.1 * min(reference_kmeans_cost(points, seed) for seed in range(10))


def test_every_debtor_is_profiled(spark, any_tables):
    profiles_sql = """
        SELECT person_root, count(*), sum(balance), max(days) FROM (
            SELECT person_root, account_no, max(book_balance) AS balance, max(days_overdue) AS days FROM portfolio
            WHERE snapshot_day = 20260109 AND book_balance > 0 AND days_overdue > 0 GROUP BY ALL
        ) WHERE person_root IS NOT NULL AND account_no IS NOT NULL GROUP BY ALL
    """
    debtors = queries.debtor_segments(spark, any_tables).collect()
    assert_same_rows(
        [row[:4] for row in debtors], fetch_sql_rows(any_tables, profiles_sql)
    )
    assert {row.segment for row in debtors} <= set(range(6))


def test_saved_segment_model_scores_new_profiles(spark, output):
    def make_profiles(*debts):
        return create_small_dataframe(
            spark,
            [(1, debt, 90) for debt in debts],
            "accounts bigint, debt double, worst_days int",
        )

    SegmentModel().fit(make_profiles(10.0, 10.0, 1e6), output)
    assert collect_sorted_rows(
        SegmentModel().score(make_profiles(20.0, 5e5), output), "debt", "segment"
    ) == [(20.0, 0), (5e5, 1)]


def test_linkage_rules(spark):
    # Synthetic debtors. Each list holds the (contract key, root, name) records from one debtor's notices.
    debtors = [
        [
            ("10", "1", "JOÃO PEREIRA DA LUZ"),
            ("10", "001", "Joao  Pereira da Luz"),
            ("11", "1", "LUZ, JAO"),
            ("10", "2", "JOAO LUZ; A/C PORTARIA"),
            ("12", "999999999", "JOAO PEREIRA LUZ E/OU JOAO PEREIRA LUZ"),
            ("12", None, None),
            ("n/a", "1", ""),
        ],
        [("10", "3", "MARIA PEREIRA LUZ")],
        [("20", "999999999", "RUI DIAS"), ("20", "999999999", "RUI DAIS")],
        [("21", "999999999", "RUI DIAS")],
        [("0", "4", "ANA MOTA LIMA")],
        [("0", "5", "ANA MOTA LIMA")],
        [("30", "6", None), ("31", "6", None)],
        # Relatives who share a contract. Different middle names or roots prevent them from being linked.
        [
            ("40", "111", "MARIA PEREIRA SILVA"),
            ("41", "111", "MARIA PEREIRA SILVA"),
            ("40", None, "MARIA SILVA"),
        ],
        [
            ("40", "222", "MARIO COSTA SILVA"),
            ("42", "222", "MARIO COSTA SILVA"),
            ("42", None, "MARIO C. SILVA"),
        ],
        [("50", None, "LIA PINTO REIS"), ("50", None, "LIA PITNO REIS")],
        [("50", None, "LIA COSTA REIS"), ("50", None, "LIA COTA REIS")],
        [("60", "7", "PAULA ROCHA")],
        [("60", "8", "PAULO ROCHA")],
    ]
    bpf_rows = [
        (key, "1", root, name, 1, 202501)
        for records in debtors
        for key, root, name in records
    ]
    ncor_rows = [
        ("13", "1", 202501, "JOAO LUS", "1-91"),
        ("contrato", "codigoproduto", None, "nome", "cpf"),
        {},
    ]
    linked_rows = link_debtors(
        make_dataframe(spark, "notices_bpf", bpf_rows * 2),
        make_dataframe(spark, "notices_ncor", ncor_rows),
    ).collect()

    records_by_debtor = defaultdict(set)
    for row in linked_rows:
        records_by_debtor[row.debtor_id].add(
            (row.contract_key, row.stated_id, row.debtor_name)
        )
    assert records_by_debtor.pop(None) == {(None, None, None)}
    debtors[0].append(("13", "1-91", "JOAO LUS"))
    assert set(map(frozenset, records_by_debtor.values())) == set(
        map(frozenset, debtors)
    )
    resolved = {
        (row.notices, row.resolved_root, row.resolved_name)
        for row in linked_rows
        if row.contract_key == "12"
    }
    assert resolved == {(2, 1, "JOAO PEREIRA LUZ")}


def test_linkage_preserves_notice_count(spark, any_tables):
    ncor_count_sql = "SELECT count(*) FROM notices_ncor WHERE product_code IS DISTINCT FROM 'codigoproduto'"
    [(notice_count,)] = fetch_sql_rows(
        any_tables, f"SELECT count(*) + ({ncor_count_sql}) FROM notices_bpf"
    )
    assert (
        sum(
            row.notices
            for row in queries.debtor_record_linkage(spark, any_tables).collect()
        )
        == notice_count
    )


def test_linkage_resolves_debtors_sharing_placeholder_root(spark, large_sample):
    # Use the contract master as ground truth for ownership, since the linkage does not read it.
    owners_sql = f"""
        SELECT {CONTRACT_KEY}::VARCHAR AS key, min(customer_key)
        FROM portfolio JOIN contracts ON account_no = {try_cast_integer("contract_no")} // 10000
        WHERE person_root = 999999999 AND customer_key <> 'K0000000000'
        GROUP BY key HAVING count(DISTINCT customer_key) = 1
    """
    owner_by_contract = dict(fetch_sql_rows(large_sample, owners_sql))
    linked_df = queries.debtor_record_linkage(spark, large_sample).filter(
        "stated_id LIKE '999%' AND debtor_name <> ''"
    )
    records = [
        (owner_by_contract[row.contract_key], row.debtor_id)
        for row in linked_df.collect()
        if row.contract_key in owner_by_contract
    ]

    def count_pairs(labels) -> int:
        return sum(comb(size, 2) for size in Counter(labels).values())

    true_pairs, predicted_pairs = (count_pairs(labels) for labels in zip(*records))
    assert count_pairs(records) / predicted_pairs > 0.99
    assert count_pairs(records) / true_pairs > 0.95
