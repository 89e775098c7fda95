"""Small test corpora and reference implementations. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Hashable, Iterable, Sequence

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dunwright.session import create_small_dataframe

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f ",
    "word",
    "Two  WORDS",
    "12345 !!!",
    "Déjà vu à  Zürich,  ΟΔΟΣ İstanbul\u0085 é ́x",
    "日本語のテキスト 😀😀 \x00 end",
    "it's  they'll\n\n\n  we've \n'd <|endoftext|> <s> x≮",
    " " * 40 + "indented" + " " * 17,
    "line\r\nline\r\n\nline\n",
]

# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "id",
    "doc",
    "version",
    "row",
    "runs",
    "edit",
    "label",
    "node",
    "count",
    "score",
    "partition",
    "a.b",
)


def documents(
    spark: SparkSession,
    texts: Sequence[str | None],
    ids: Sequence[int | None] | None = None,
) -> DataFrame:
    rows = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    return create_small_dataframe(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMNS))


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ke mi no ru sa te vo"
) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_connected_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> dict:
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parent[max_root] = min_root
    return {node: find_root(node) for node in parent}
