"""Test input loading, table storage and the shared scratch directory."""

import random
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from dunwright import StoredTable, Tables
from dunwright.session import (
    CHECKPOINT_SETTING,
    collect_small,
    materialize,
    create_scratch_dir,
    create_small_dataframe,
)
from dunwright.sources.files import Folder
from dunwright.sources.formats import delimited_text
from dunwright.sources.schemas import SchemaError
from dunwright.sources.store import overwrite_table
from tests.building import make_dataframe
from tests.comparing import assert_same_rows, collect_sorted_rows

CUSTOMERS = [("K1", "1", "20260114"), ("K2", None, "20260115")]


def test_reads_from_dataframe_path_catalog_or_stored_table(spark, output):
    customers_df = make_dataframe(spark, "customers", CUSTOMERS)
    customers_df.write.partitionBy("snapshot_day").parquet(f"{output}/by_day")
    reordered_df = customers_df.selectExpr(
        "1 AS extra", "snapshot_day", "holder_code", "customer_key AS CUSTOMER_KEY"
    )
    reordered_df.createTempView("master")
    overwrite_table(customers_df, f"{output}/loaded")
    for location in (
        customers_df,
        f"{output}/by_day",
        "catalog:master",
        f"stored:{output}/loaded",
    ):
        loaded_df = Tables(spark, locations={"customers": location})["customers"]
        assert (loaded_df.dtypes, collect_sorted_rows(loaded_df)) == (
            customers_df.dtypes,
            CUSTOMERS,
        )


def test_reports_all_schema_mismatches(spark):
    invalid_df = (
        make_dataframe(spark, "customers", [])
        .drop("holder_code")
        .withColumn("snapshot_day", F.lit(20260115))
    )
    with pytest.raises(
        SchemaError,
        match="customers: holder_code is missing; snapshot_day is int, not string",
    ):
        Tables(spark, locations={"customers": invalid_df}).open(["customers"])


def test_rejects_unknown_table_or_missing_location(spark):
    with pytest.raises(ValueError, match="Unknown tables: costumers"):
        Tables(spark, locations={"costumers": "somewhere"})
    with pytest.raises(ValueError, match="No location"):
        Tables(spark).open(["customers"])


def test_interrupted_write_preserves_committed_rows(
    spark, output, stopped_before_commit
):
    table = StoredTable(spark, output)
    table.replace(spark.range(2), progress="first")
    with stopped_before_commit("output"):
        table.replace(spark.range(5), progress="second")
    assert (collect_sorted_rows(table.read()), table.progress()) == (
        [(0,), (1,)],
        "first",
    )

    table.replace(spark.range(1))
    assert collect_sorted_rows(table.read()) == [(0,)]
    assert len(table.folders()) == 1
    assert len(set(table.unused_folders()) - set(table.folders())) == 2


def test_uncommitted_table_cannot_be_read(spark, output, stopped_before_commit):
    with stopped_before_commit("output"):
        overwrite_table(spark.range(5), output)
    with pytest.raises(FileNotFoundError):
        StoredTable(spark, output).read()


def test_append_overwrites_only_specified_partitions(spark, output):
    def make_batch(*rows):
        return create_small_dataframe(spark, rows, "day int, value string")

    table = StoredTable(spark, output, partition_by="day").create(
        "day int, value string"
    )
    assert collect_sorted_rows(table.read()) == []
    table.append(make_batch((1, "a"), (11, "b"), (2, "c"), (None, "d")))
    table.append(make_batch((1, "e"), (11, "f")), replacing=[1, 2])
    assert collect_sorted_rows(table.read()) == [
        (None, "d"),
        (1, "e"),
        (11, "b"),
        (11, "f"),
    ]
    table.append(make_batch(), replacing=[None, 11])
    assert collect_sorted_rows(table.create("day int, value string").read()) == [
        (1, "e")
    ]


def test_writes_do_not_modify_existing_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("keep")
    for size in (1, 2):
        overwrite_table(spark.range(size), str(tmp_path))
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).publish_text("notes.txt", "other")
    with pytest.raises(FileExistsError):
        Folder(spark, str(tmp_path)).create_temporary()
    assert (tmp_path / "notes.txt").read_text() == "keep"


@pytest.mark.parametrize(
    "dialect", [delimited_text(), delimited_text(separator=",", line_end="\r\n")]
)
def test_delimited_files_round_trip_arbitrary_strings(spark, output, dialect):
    # Synthetic values built from characters that commonly break delimited text parsing.
    rng = random.Random(0)
    tokens = [*";,\"\\\r\n\t #'aã\0\ufeff\u2028\U0001f600", "\r\n", '""', "null", "\\N"]
    strings = [
        None,
        "",
        *tokens,
        "x" * 20_000,
        *("".join(rng.choices(tokens, k=4)) for _ in range(1000)),
    ]
    rows = [(first, rng.choice(strings), last) for first, last in zip(strings, strings)]
    table = StoredTable(spark, output, file_format=dialect)
    table.replace(
        create_small_dataframe(spark, rows, "first string, middle string, last string")
    )
    assert_same_rows(table.read().collect(), rows)


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(spark.conf.get(CHECKPOINT_SETTING)).as_uri()
    files = materialize(spark.range(3), "trial").inputFiles()
    assert files and all(path.startswith(checkpoint_uri) for path in files)


def test_scratch_dir_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        create_scratch_dir(
            SimpleNamespace(conf={}, sparkContext=spark_context), "trial"
        )


def test_collect_small_raises_over_limit_instead_of_truncating(spark):
    assert len(collect_small(spark.range(3), "days", limit=3)) == 3
    with pytest.raises(ValueError, match="at most 3 days"):
        collect_small(spark.range(4), "days", limit=3)
