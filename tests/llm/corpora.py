"""Small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "_salt block component count digest fold key length lot node part payload place rank row score seed "
    "segment shard text_hash tile toxic vector"
).split()

SYLLABLES = {
    "north": "sk vin dal ur ty fjor ek strand holm by".split(),
    "south": "la mi ra co ni za be lo que ño".split(),
    "east": "ка ро ми ту ле ва жи но ста ры".split(),
    "west": "wh oo gh ea th pp xw uff ough aw".split(),
}


def make_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = DOCUMENTS_SCHEMA
) -> DataFrame:
    """Create a DataFrame from `rows`, adding `CONFLICTING_COLUMNS` to expose column name collisions."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    df = spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
    return df.selectExpr(
        "*",
        *(
            f"'other' AS {name}"
            for name in CONFLICTING_COLUMNS
            if name not in struct.names
        ),
    )


def random_text(rng: random.Random, num_words: int, language: str = "south") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def reference_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node):
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted((find_root(a), find_root(b)))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
