"""Check that sketch estimates stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest

from dunwright import StoredTable
from dunwright.sketches import queries
from dunwright.sketches.debtors import estimate_debtors_between, store_debtor_sketches
from dunwright.sketches.placeholders import MONITORED_COLUMNS, find_frequent_values
from dunwright.sketches.suppression import screen_accounts, store_suppression_filter
from tests.building import make_dataframe
from tests.comparing import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_sample", "messy", "empty"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def test_distinct_debtor_estimates_are_within_five_percent(spark, folder):
    roots_by_group = defaultdict(list)
    not_null_sql = "person_root IS NOT NULL AND snapshot_day IS NOT NULL"
    for *group, root in fetch_sql_rows(
        folder,
        f"SELECT franchise, snapshot_day, person_root FROM portfolio WHERE {not_null_sql}",
    ):
        roots_by_group[tuple(group)].append(root)
    estimates = queries.approx_distinct_debtors(spark, folder).collect()
    assert Counter(row[:2] for row in estimates) == Counter(roots_by_group.keys())
    for franchise, day, row_count, debtor_count, cumulative_count in estimates:
        cumulative_roots = {
            root
            for key, roots in roots_by_group.items()
            if key[0] == franchise and key[1] <= day
            for root in roots
        }
        assert row_count == len(roots_by_group[franchise, day])
        assert debtor_count == pytest.approx(
            len(set(roots_by_group[franchise, day])), rel=0.05, abs=2
        )
        assert cumulative_count == pytest.approx(len(cumulative_roots), rel=0.05, abs=2)


def test_stored_sketches_support_date_range_queries(spark, output):
    for day, roots in [(1, [1, 2]), (2, [8, 9]), (3, [4]), (2, [2, 3])]:
        snapshot_df = make_dataframe(
            spark,
            "portfolio",
            [{"snapshot_day": day, "person_root": root} for root in roots],
        )
        sketches = store_debtor_sketches(snapshot_df, output)
    assert [
        estimate_debtors_between(sketches, *day_range).first().debtors
        for day_range in [(1, 2), (2, 3), (1, 3)]
    ] == [3, 3, 4]


def test_quantiles_are_observed_balances_within_rank_tolerance(spark, folder):
    groups = fetch_sql_rows(
        folder,
        """SELECT snapshot_day, franchise, channel, list(book_balance ORDER BY book_balance) FROM portfolio
        WHERE days_overdue BETWEEN 90 AND 364 AND snapshot_day IS NOT NULL AND book_balance IS NOT NULL GROUP BY ALL""",
    )
    estimates = {
        row[:4]: row
        for row in queries.approx_balance_quantiles(spark, folder).collect()
    }
    assert len(estimates) == 5 * len(groups)
    for *group, balances in groups:
        rows = [estimates[*group, pct] for pct in (25, 50, 75, 90, 99)]
        assert [row.balance for row in rows] == sorted(row.balance for row in rows)
        for row in rows:
            min_rank = bisect_left(balances, row.balance) + 1
            max_rank = bisect_right(balances, row.balance)
            tolerance = 0.005 * len(balances) + 1
            assert row.row_count == len(balances) and min_rank <= max_rank
            assert (
                min_rank - tolerance
                <= len(balances) * row.pct / 100
                <= max_rank + tolerance
            )


def test_detects_placeholders_and_excludes_rare_values(spark, folder):
    placeholder_rows = queries.approx_placeholder_keys(spark, folder).collect()
    for table, column in MONITORED_COLUMNS.items():
        values = fetch_sql_rows(
            folder, f"SELECT {column}::VARCHAR FROM {table} WHERE {column} IS NOT NULL"
        )
        counts = Counter(value for (value,) in values)
        reported = {
            row.key_value: row
            for row in placeholder_rows
            if row.source_column == f"{table}.{column}"
        }
        assert {
            value for value, count in counts.items() if count >= 0.01 * len(values)
        } <= set(reported)
        for value, row in reported.items():
            assert row.filled_rows == len(values)
            assert (
                abs(row.approx_rows - counts[value])
                <= 0.005 * len(values)
                <= counts[value]
            )


def test_frequency_threshold_holds_at_high_cardinality(spark):
    df = spark.range(1_000_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 201 = 1, -2, id)) AS v"
    )
    assert collect_sorted_rows(find_frequent_values(df, "v"), "key_value") == [("-1",)]


def test_suppression_filter_has_no_false_negatives(spark, folder):
    was_sent_sql = "EXISTS (FROM sent_letters WHERE document_no = account_no::VARCHAR)"
    expected = dict(
        fetch_sql_rows(
            folder,
            f"SELECT DISTINCT account_no, {was_sent_sql} FROM portfolio WHERE account_no IS NOT NULL",
        )
    )
    screened_rows = queries.approx_suppression_screen(spark, folder).collect()
    assert sorted(account for account, _ in screened_rows) == sorted(expected)
    confusion_matrix = Counter(
        (expected[account], maybe_sent) for account, maybe_sent in screened_rows
    )
    assert set(confusion_matrix) <= {(True, True), (False, False), (False, True)}
    assert confusion_matrix[False, True] <= max(
        5, 0.01 * confusion_matrix[False, False]
    )


def test_stored_filter_is_compact_with_low_false_positive_rate(spark, output):
    n_entries = 100_000
    store_suppression_filter(
        spark.range(2 * n_entries).selectExpr("string(id div 2) AS document_no"), output
    )
    assert sum(StoredTable(spark, output).folder_sizes()) <= 4 * n_entries
    flagged_df = screen_accounts(
        spark.range(2 * n_entries).toDF("account_no"), output
    ).filter("maybe_sent")
    assert flagged_df.filter(f"account_no < {n_entries}").count() == n_entries
    assert flagged_df.filter(f"account_no >= {n_entries}").count() < n_entries / 1000
