"""A compact stand-in for the suppression list that never misses a mailed account.

It is a blocked Bloom filter (Putze, Sanders and Singler, 2007) held as a table with one row per block. All
bits of an entry lie in one block, so screening is an equi-join, and the filter never has to fit on one
machine. It takes about three bytes per entry and wrongly flags about one account in 2,000.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dunwright.operators.keyed import lookup
from dunwright.operators.suppression import get_mailed_accounts
from dunwright.sources.store import StoredTable

ENTRIES_PER_BLOCK = 12
WORDS_PER_BLOCK = 4
BITS_PER_WORD = 64


def _block_index(num_blocks: int) -> Column:
    return (
        F.pmod(F.xxhash64("account_no"), F.lit(num_blocks)).cast("int").alias("block")
    )


def _bit_mask(word_index: int) -> Column:
    """Return the mask of the two bits that an account sets in the given word of its block."""
    bit_positions = [
        f"int(pmod(xxhash64(account_no, {word_index}, {bit}), {BITS_PER_WORD}))"
        for bit in (0, 1)
    ]
    return F.expr(
        " | ".join(f"shiftleft(1L, {position})" for position in bit_positions)
    )


def store_suppression_filter(sent_letters: DataFrame, output: str) -> None:
    """Build a Bloom filter of the suppressed accounts and store it at `output`."""
    accounts = get_mailed_accounts(sent_letters)
    num_blocks = math.ceil(accounts.count() / ENTRIES_PER_BLOCK) + 1
    words = F.array(*(F.bit_or(_bit_mask(i)) for i in range(WORDS_PER_BLOCK))).alias(
        "words"
    )
    filter_table = StoredTable(sent_letters.sparkSession, output)
    filter_table.replace(
        accounts.groupBy(_block_index(num_blocks)).agg(words),
        progress={"blocks": num_blocks},
    )


def screen_accounts(accounts: DataFrame, filter_path: str) -> DataFrame:
    """Add a `maybe_sent` column. There are no false negatives; verify positives against the suppression list."""
    filter_table = StoredTable(accounts.sparkSession, filter_path)
    blocks = filter_table.read()
    accounts_with_block = accounts.select(
        "*", _block_index(filter_table.progress()["blocks"])
    )
    word_matches = [
        F.col("words")[i].bitwiseAND(_bit_mask(i)) == _bit_mask(i)
        for i in range(WORDS_PER_BLOCK)
    ]
    maybe_sent = F.coalesce(F.least(*word_matches), F.lit(False))
    return lookup(accounts_with_block, blocks, ["block"]).select(
        *accounts.columns, maybe_sent.alias("maybe_sent")
    )
