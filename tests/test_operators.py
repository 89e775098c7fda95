"""Test the generic DataFrame operators against brute-force reference implementations."""

import random
import re
from collections import Counter, defaultdict
from datetime import date, timedelta
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from dunwright.functions.ordering import ascending, descending, latest_first
from dunwright.operators import components, keyed
from dunwright.operators.keyed import (
    GROUP_LIMIT_SETTING,
    first_per_key,
    join_null_safe,
    lookup,
    lookup_all,
    restore_duplicates,
    top_n_per_key,
)
from dunwright.operators.numbering import number_by_class
from dunwright.operators.timeline import (
    join_in_period,
    pair_consecutive_periods,
    collapse_consecutive_states,
)
from dunwright.plans.expected_sql import LARGEST_PER_PERSON
from dunwright.reports.queries import contact_clusters, order_by_flag
from dunwright.session import create_small_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows, fetch_sql_rows


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    df = create_small_dataframe(
        spark,
        [(1, "a", 10), (1, "a", 10), (1, None, 11), (2, "b", 12)],
        "k int, t string, x int",
    )
    lookup_df = create_small_dataframe(
        spark,
        [(1, "a", 20), (1, "a", 21), (1, None, 22), (3, "b", 23)],
        "k int, t string, y int",
    )
    assert collect_sorted_rows(
        lookup(df, lookup_df, ["k", "t"], how)
    ) == collect_sorted_rows(df.join(lookup_df, ["k", "t"], how))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("band_size", [1, 1000])
def test_salting_hot_keys_preserves_join_results(spark, how, band_size):
    df = spark.range(100).selectExpr("if(id < 80, 0, nullif(id, 99)) AS k", "id AS x")
    lookup_df = spark.range(50, 150).selectExpr(
        "CASE WHEN id < 90 THEN 0 WHEN id < 120 THEN id - id % 2 END k", "id AS y"
    )
    assert collect_sorted_rows(
        lookup_all(df, lookup_df, ["k"], how, band_size)
    ) == collect_sorted_rows(df.join(lookup_df, "k", how))


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("use_all_tasks", [True, False])
def test_lookup_all_handles_nulls_duplicates_and_unsalted_hot_keys(
    spark, monkeypatch, how, use_all_tasks
):
    monkeypatch.setattr(keyed, "BANDED_KEYS", 2)
    df = create_small_dataframe(
        spark,
        [(k, x) for k in (None, 0, 1, 2, 3, 4, 5) for x in (None, 1, 1)],
        "k int, x int",
    )
    sizes = {None: 9, 0: 9, 1: 6, 2: 6, 3: 6, 4: 0}
    lookup_df = create_small_dataframe(
        spark,
        [(k, y) for k, size in sizes.items() for y in (None, *range(size))],
        "k int, y int",
    )
    for right_df in (lookup_df, lookup_df.limit(0)):
        assert collect_sorted_rows(
            lookup_all(df, right_df, ["k"], how, 1, use_all_tasks)
        ) == collect_sorted_rows(df.join(right_df, "k", how))


def test_restores_duplicates_from_counts(spark):
    df = create_small_dataframe(
        spark,
        [(None,)] * 4 + [(value,) for value in range(9) for _ in range(value)],
        "value int",
    )
    assert collect_sorted_rows(
        restore_duplicates(df.groupBy("value").count(), "count", chunk=3)
    ) == collect_sorted_rows(df)


def test_null_safe_join_matches_null_keys(spark):
    df = create_small_dataframe(spark, [(None, 1), ("a", 2)], "k string, x int")
    assert collect_sorted_rows(
        join_null_safe(
            df, create_small_dataframe(spark, [(None, 3)], "k string, y int"), ["k"]
        )
    ) == [(None, 1, 3)]


def test_first_per_key_matches_nulls_last_sort(spark):
    rng = random.Random(0)
    strings = [None, "", "Z", "a", "\uffff", "\U0001f600"]
    choices = [[None, -1, 0, 5], [None, date(1960, 1, 1), date(2026, 1, 1)], strings]
    rows = [(rng.randrange(200), *map(rng.choice, choices)) for _ in range(800)]
    df = create_small_dataframe(spark, rows, "k int, n int, d date, t string")
    expected_df = top_n_per_key(
        df,
        ["k"],
        [F.desc_nulls_last("n"), F.desc_nulls_last("d"), F.asc_nulls_last("t")],
        1,
    )
    actual_df = first_per_key(
        df, ["k"], [descending("n"), latest_first("d"), ascending("t")]
    )
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        expected_df.drop("place")
    )


@pytest.mark.parametrize("trimming_limit", [1000, 2])
def test_top_n_is_independent_of_group_limit_threshold(
    spark, configure, trimming_limit
):
    configure({GROUP_LIMIT_SETTING: trimming_limit})
    df = spark.range(100).selectExpr("nullif(id % 2, 0) AS k", "id")
    expected = [
        (None, 94, 3),
        (None, 96, 2),
        (None, 98, 1),
        (1, 95, 3),
        (1, 97, 2),
        (1, 99, 1),
    ]
    assert collect_sorted_rows(top_n_per_key(df, ["k"], [F.desc("id")], 3)) == expected


def test_consecutive_period_pairs_include_empty_periods(spark):
    df = create_small_dataframe(
        spark,
        [("a", 1, 5), ("a", 1, 7), ("a", 2, None), ("b", 4, 1)],
        "k string, period int, v int",
    )
    assert collect_sorted_rows(
        pair_consecutive_periods(df, "k", "period", [1, 2, 3, 4], ["v"])
    ) == [
        ("a", 1, 2, True, 7, True, None),
        ("a", 2, 3, True, None, False, None),
        ("b", 3, 4, False, None, True, 1),
    ]


def test_consecutive_states_collapse_across_gaps_and_allow_nulls(spark):
    df = create_small_dataframe(
        spark,
        [(1, 1, None), (1, 5, None), (1, 6, "x"), (1, 9, None)],
        "k int, t int, state string",
    )
    columns = ["k", "stretch_no", "state", "t", "last_seen", "times_seen", "ended_on"]
    assert collect_sorted_rows(
        collapse_consecutive_states(df, "k", "t", ["state"]), *columns
    ) == [
        (1, 1, None, 1, 5, 2, 6),
        (1, 2, "x", 6, 6, 1, 9),
        (1, 3, None, 9, 9, 1, None),
    ]


@pytest.mark.parametrize("slot_days", [1, 7, 100])
def test_range_join_matches_events_to_all_containing_periods(spark, slot_days):
    days = [date(1969, 12, 1) + timedelta(offset) for offset in range(60)]
    periods = [
        (1, start, start + timedelta(length))
        for start in days[::9]
        for length in (0, 12)
    ]
    events_df = create_small_dataframe(
        spark, [(key, day) for key in (1, 2) for day in days], "k int, day date"
    )
    periods_df = create_small_dataframe(spark, periods, "k int, first date, last date")
    joined_df = join_in_period(
        events_df, periods_df, "k", "day", ("first", "last"), slot_days, "inner"
    )
    assert_same_rows(
        joined_df.collect(),
        [
            (1, day, start, end)
            for day in days
            for _, start, end in periods
            if start <= day <= end
        ],
    )


def test_numbering_does_not_depend_on_partitioning(spark):
    df = spark.range(1000).selectExpr("id", "int(id % 10 > 0) AS class")
    baseline_rows, repartitioned_rows = (
        collect_sorted_rows(
            number_by_class(df.repartition(n_partitions), "class", "id", "place")
        )
        for n_partitions in (1, 7)
    )
    assert baseline_rows == repartitioned_rows
    assert sorted(
        (row_number, class_id) for _, class_id, row_number in baseline_rows
    ) == list(enumerate([0] * 100 + [1] * 900, start=1))


def test_worklist_numbers_analytic_base_with_unnotified_first(spark, any_tables):
    worklist = sorted(
        order_by_flag(spark, any_tables).collect(), key=lambda row: row.list_position
    )
    base_rows = fetch_sql_rows(
        any_tables,
        f"SELECT person_root, account_no, book_balance, notified FROM ({LARGEST_PER_PERSON})",
    )
    assert_same_rows([row[:-1] for row in worklist], base_rows)
    assert [row.list_position for row in worklist] == list(range(1, len(base_rows) + 1))
    assert [row.notified for row in worklist] == sorted(
        row.notified for row in worklist
    )


def reference_connected_components(nodes, groups) -> dict:
    """Map each node to the smallest node connected to it through overlapping groups."""
    labels = {node: node for node in nodes}
    while unmerged_groups := [
        group for group in groups if len({labels[node] for node in group}) > 1
    ]:
        for group in unmerged_groups:
            labels.update(dict.fromkeys(group, min(labels[node] for node in group)))
    return labels


@pytest.mark.parametrize("edges_at_once", [7, components.EDGES_AT_ONCE])
def test_connected_components_of_chain_star_and_random_graphs(
    spark, monkeypatch, edges_at_once
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", edges_at_once)
    rng = random.Random(3)
    chain = rng.sample(range(300), 300)
    pairs = [*zip(chain, chain[1:]), *((1999, leaf) for leaf in range(1000, 1500))]
    pairs += [rng.sample(range(2000, 2600), 2) for _ in range(300)]
    edges_df = create_small_dataframe(
        spark, [(max(pair), min(pair)) for pair in pairs * 2], "node int, lower int"
    )
    expected = reference_connected_components(
        {node for pair in pairs for node in pair}, pairs
    )
    nodes_df = create_small_dataframe(spark, [(node,) for node in expected], "node int")
    assert collect_sorted_rows(
        components.label_clusters(nodes_df, "node", edges_df), "node", "cluster_key"
    ) == sorted(expected.items())


@pytest.mark.parametrize(
    ("node", "lower", "edges_at_once", "most_passes"),
    [
        pytest.param("id + 1", "0L", 1, 1, id="star around the least node"),
        pytest.param("500L", "id", 1, 2, id="star around the greatest node"),
        pytest.param("id + 1", "id", 1, 18, id="chain in rising order"),
        pytest.param("id + 1", "id", 500, 2, id="chain that tasks shorten"),
        pytest.param(
            "concat('é', id + 1)",
            "concat('é', id)",
            500,
            2,
            id="chain of texts that tasks shorten",
        ),
    ],
)
def test_connected_components_converge_within_iteration_limit(
    spark, monkeypatch, node, lower, edges_at_once, most_passes
):
    monkeypatch.setattr(components, "EDGES_AT_ONCE", edges_at_once)
    monkeypatch.setattr(
        components, "_merges", merges_spy := Mock(wraps=components._merges)
    )
    labels_df, n_nodes = components.find_connected_components(
        spark.range(500).selectExpr(f"{node} AS node", f"{lower} AS lower")
    )
    assert (
        collect_sorted_rows(labels_df.groupBy("label").count(), "count")
        == [(501,)]
        == [(n_nodes,)]
    )
    assert merges_spy.call_count <= most_passes


def test_contact_clusters_include_transitive_links(spark, any_tables):
    customers = set()
    customers_by_contact = defaultdict(list)
    contacts_sql = "SELECT customer_key, phone, NULL FROM phones UNION ALL SELECT customer_key, NULL, email FROM emails"
    for customer, phone, email in fetch_sql_rows(
        any_tables, f"FROM ({contacts_sql}) WHERE customer_key IS NOT NULL"
    ):
        customers.add(customer)
        digits = re.sub("[^0-9]", "", phone or "")
        address = (email or "").lower().strip(" ")
        if len(digits) in (10, 11) and len(set(digits)) > 1:
            customers_by_contact[digits].append(customer)
        if "@" in address and not address.endswith(".invalid"):
            customers_by_contact[address].append(customer)
    cluster_keys = reference_connected_components(
        customers, customers_by_contact.values()
    )
    cluster_sizes = Counter(cluster_keys.values())
    expected = [
        (customer, key, cluster_sizes[key]) for customer, key in cluster_keys.items()
    ]
    assert_same_rows(contact_clusters(spark, any_tables).collect(), expected)
