"""Record linkage of debtor notices across both feeds, tolerating misspelt names and wrong or missing ids.

A *mention* is a distinct combination of contract, taxpayer root and name. Two mentions are the same debtor when

* they share a valid root or a contract (their *anchor*), and their names match; or
* they share a full name of three or more tokens that is associated with at most one valid root.

Two names match if every token of the shorter matches one in the longer: first with first, last with last, and each
middle name with a middle name or its initial. A token may contain a typo, unless the mentions have different valid
roots, since relatives often have nearly identical names. A mention without a name is linked to the mention with
the most notices for its root, or for its contract if it has no root.

Blocking avoids all-pairs comparison. Similar spellings share a block, and each is compared only with the *leaders*
of its blocks, the names with the most tokens. It is linked to the closest match, so a short name cannot merge two
people. Mentions and keys are 64-bit hashes, whose collision rate is far below the error rate of the matching rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.functions.numbers import read_integer
from dunwright.functions.ordering import ascending, descending, first_by
from dunwright.functions.tax_ids import PLACEHOLDER_ROOT, root_of_tax_id
from dunwright.functions.text import plain_name
from dunwright.operators.components import (
    find_connected_components,
    build_shared_value_edges,
)
from dunwright.operators.keyed import first_per_key, lookup, union_all
from dunwright.operators.notices import NCOR_HEADER
from dunwright.session import materialize

# Particles in Portuguese names, and conjunctions between the names of joint holders.
NAME_STOP_WORDS = ["DA", "DAS", "DE", "DO", "DOS", "E", "OU"]

# Matches a postal care-of suffix, which is not part of the name.
CARE_OF_PATTERN = r"\bA/C\b.*"

RECORD_COLUMNS = ("feed", "contract_key", "stated_id", "debtor_name")


def link_debtors(bpf: DataFrame, ncor: DataFrame) -> DataFrame:
    """Return each distinct record of both feeds with its `debtor_id` and that debtor's most frequent root and name.

    `debtor_id` is null for a record that has no valid contract, root or name.
    """
    records = materialize(_build_notice_records(bpf, ncor), "linkage")
    mentions = records.filter("mention IS NOT NULL").select(
        "mention", "contract", "root", "name", "notices"
    )
    # Roots and contracts are both positive, so negating contracts avoids collisions in the shared key column.
    anchored = mentions.selectExpr(
        "*", "explode(array_compact(array(root, -contract))) AS anchor"
    )
    exact_edges = build_shared_value_edges(
        _get_unambiguous_name_keys(mentions), "mention", "key"
    )
    edges = union_all(
        exact_edges,
        _build_fuzzy_name_edges(anchored.dropna(subset="name")),
        _build_missing_name_edges(anchored),
    )
    debtors = find_connected_components(edges)[0].toDF("mention", "debtor_id")

    linked = lookup(records, debtors, ["mention"]).withColumn(
        "debtor_id", F.coalesce("debtor_id", "mention")
    )
    resolved = _get_mode_per_debtor(linked, "root").join(
        _get_mode_per_debtor(linked, "name"), "debtor_id", "full"
    )
    return lookup(
        linked.select(*RECORD_COLUMNS, "notices", "debtor_id"), resolved, ["debtor_id"]
    )


def _build_notice_records(bpf: DataFrame, ncor: DataFrame) -> DataFrame:
    ncor_notices = ncor.filter(~F.col("product_code").eqNullSafe(NCOR_HEADER))
    feeds = union_all(
        bpf.selectExpr(
            "'bpf' AS feed", "contract_key", "person_root AS stated_id", "debtor_name"
        ),
        ncor_notices.selectExpr(
            "'ncor' AS feed", "contract_key", "tax_id AS stated_id", "debtor_name"
        ),
    )
    stated_id, contract, root, name = map(
        F.col, ("stated_id", "contract", "root", "name")
    )
    parsed_cols = {
        "contract": read_integer(F.col("contract_key")),
        "root": F.when(F.col("feed") == "bpf", read_integer(stated_id)).otherwise(
            root_of_tax_id(stated_id)
        ),
        "name": plain_name(F.col("debtor_name")),
    }
    cleaned_cols = {
        "contract": F.when(contract > 0, contract),
        "root": F.when((root > 0) & (root != PLACEHOLDER_ROOT), root),
        "name": _tokenize_name(name),
    }
    has_identifier = contract.isNotNull() | root.isNotNull() | name.isNotNull()
    return (
        feeds.groupBy(*RECORD_COLUMNS)
        .agg(F.count("*").alias("notices"))
        .withColumns(parsed_cols)
        .withColumns(cleaned_cols)
        .withColumn(
            "mention", F.when(has_identifier, F.xxhash64(-contract, root, name))
        )
    )


def _tokenize_name(name: Column) -> Column:
    """Return a normalized name's distinct tokens joined by spaces, with `LAST, FIRST` reordered. Null if empty."""
    reordered = F.regexp_replace(
        F.regexp_replace(name, CARE_OF_PATTERN, ""), "^([^,]*),(.*)", "$2 $1"
    )
    tokens = F.array_except(
        F.regexp_extract_all(reordered, F.lit(r"\p{L}+"), 0), F.lit(NAME_STOP_WORDS)
    )
    return F.nullif(F.array_join(tokens, " "), F.lit(""))


def _build_fuzzy_blocking_keys(fuzzy_col: str, exact_col: str) -> Column:
    """Build blocking keys that pair `exact_col` with `fuzzy_col` and each of its single-character deletions.

    Two tokens share a key when they differ by one deleted, inserted, substituted or moved character.
    """
    length = F.length(fuzzy_col)

    def build_deletion_key(index: Column) -> Column:
        variant = F.concat(
            F.substring(fuzzy_col, 1, index), F.substring(fuzzy_col, index + 2, length)
        )
        return F.xxhash64("anchor", F.lit(fuzzy_col), variant, exact_col)

    return F.transform(F.sequence(F.lit(0), length), build_deletion_key)


def _build_fuzzy_name_edges(named_mentions: DataFrame) -> DataFrame:
    """Build at most one edge per mention and anchor, to the closest matching name with that anchor."""
    mentions = named_mentions.groupBy("anchor", "mention", "root", "name").agg(
        F.sum("notices").alias("notices")
    )
    shared_anchors = (
        named_mentions.groupBy("anchor")
        .agg(F.expr("min(mention) < max(mention) AS several"))
        .filter("several")
    )
    # Each mention explodes into dozens of blocks, so repartition first to avoid skew from hot anchors.
    repartitioned = lookup(
        mentions, shared_anchors, ["anchor"], "left_semi"
    ).repartition("mention")

    tokens = F.split("name", " ")
    name_cols = {
        "first": F.element_at(tokens, 1),
        "last": F.element_at(tokens, -1),
        "n_words": F.size(tokens),
    }
    initials = F.transform(
        _extract_middle_names(tokens), lambda token: F.substring(token, 1, 1)
    )
    blocked = (
        repartitioned.withColumns(name_cols)
        .withColumn(
            "ends",
            F.explode(
                F.array_union(
                    _build_fuzzy_blocking_keys("first", "last"),
                    _build_fuzzy_blocking_keys("last", "first"),
                )
            ),
        )
        # The narrower blocks let one person's name variants match when a relative is the leader of the broad block.
        .withColumn(
            "block",
            F.explode(
                F.array(
                    "ends", F.xxhash64("ends", initials), F.xxhash64("anchor", "name")
                )
            ),
        )
        .select("block", "anchor", "n_words", "notices", "mention", "root", "name")
        .distinct()
    )
    blocked = materialize(blocked, "name-blocks")
    leaders = first_per_key(
        blocked,
        ["block"],
        (descending("n_words"), descending("notices"), ascending("mention")),
    )
    pairs = lookup(
        blocked,
        leaders.selectExpr("block", "struct(mention, root, name) AS leader"),
        ["block"],
        "inner",
    )
    matches = (
        pairs.filter("mention <> leader.mention")
        .drop("block")
        .distinct()
        .filter(_matches_leader_name())
    )
    best_matches = matches.groupBy("anchor", "mention").agg(
        F.min(F.struct(F.levenshtein("name", "leader.name"), "leader.mention"))[
            "mention"
        ].alias("leader")
    )
    return best_matches.selectExpr(
        "greatest(mention, leader) AS node", "least(mention, leader) AS lower"
    )


def _extract_middle_names(tokens: Column) -> Column:
    return F.slice(tokens, 2, F.greatest(F.size(tokens) - 2, F.lit(0)))


def _matches_leader_name() -> Column:
    """Check whether a name matches its `leader`'s. Blocking ensures first and last names differ by at most one typo."""
    tokens = F.split("name", " ")
    leader_tokens = F.split("leader.name", " ")
    allow_typos = F.expr("(root <> leader.root) IS NOT TRUE")

    def tokens_match(left: Column, right: Column) -> Column:
        is_initial = (left == F.substring(right, 1, 1)) | (
            right == F.substring(left, 1, 1)
        )
        is_anagram = F.array_sort(F.split(left, "")) == F.array_sort(F.split(right, ""))
        is_typo = F.levenshtein(left, right) <= F.when(is_anagram, 2).otherwise(1)
        return (left == right) | is_initial | (allow_typos & is_typo)

    same_first_last = (F.element_at(tokens, 1) == F.element_at(leader_tokens, 1)) & (
        F.element_at(tokens, -1) == F.element_at(leader_tokens, -1)
    )
    middle_names_match = F.forall(
        _extract_middle_names(tokens),
        lambda x: F.exists(
            _extract_middle_names(leader_tokens), lambda y: tokens_match(x, y)
        ),
    )
    return (same_first_last | allow_typos) & middle_names_match


def _get_unambiguous_name_keys(mentions: DataFrame) -> DataFrame:
    full_names = mentions.filter("name LIKE '% % %'").selectExpr(
        "mention", "root", "xxhash64(name) AS key"
    )
    ambiguous_keys = (
        full_names.groupBy("key")
        .agg(F.expr("min(root) < max(root) AS several"))
        .filter("several")
    )
    return lookup(full_names.drop("root"), ambiguous_keys, ["key"], "left_anti")


def _build_missing_name_edges(anchored: DataFrame) -> DataFrame:
    """Build at most one edge per mention without a name, so that it can never merge two debtors."""
    flagged = anchored.selectExpr("*", "name IS NULL AS nameless")
    order = (ascending("nameless"), descending("notices"), ascending("mention"))
    leaders = flagged.groupBy("anchor").agg(first_by("mention", order).alias("leader"))
    matches = lookup(
        flagged.filter("nameless AND anchor = coalesce(root, -contract)"),
        leaders,
        ["anchor"],
        "inner",
    )
    return matches.filter("mention <> leader").selectExpr(
        "greatest(mention, leader) AS node", "least(mention, leader) AS lower"
    )


def _get_mode_per_debtor(linked: DataFrame, column: str) -> DataFrame:
    counts = (
        linked.filter(F.col(column).isNotNull())
        .groupBy("debtor_id", column)
        .agg(F.sum("notices").alias("votes"))
    )
    return counts.groupBy("debtor_id").agg(
        first_by(column, (descending("votes"), ascending(column))).alias(
            f"resolved_{column}"
        )
    )
