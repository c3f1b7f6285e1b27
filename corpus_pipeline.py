"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the directory containing the
`labels` and `benchmark` tables. All stages but the last are filters: they return the retained rows
unchanged, including any extra columns. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgersift.llm import decontamination, queries, simhash
from ledgersift.sources.scratch import advance, save


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from `docs`.

    A document's own `lang` is ignored when classifying it and may be null. Duplicate rows get the same result.
    """
    return queries.fit_corpus_language_identifier(docs).accepted(docs)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on the labelled subset of `docs`.

    Null and empty texts get the lowest score. Rows without an id or a label are scored like any other.
    """
    classifier = queries.fit_corpus_toxicity_classifier(
        docs, queries.table(spark, sf_dir, "labels")
    )
    return docs.filter(classifier.score(docs["text"]) < queries.TOXICITY_THRESHOLD)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate by SimHash group, keeping the row with the smallest id (nulls last).

    Null and blank texts form a single group. Exact duplicate rows also share a group.
    """
    return simhash.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap a benchmark item, regardless of id. Null and empty texts are kept."""
    return decontamination.drop_contaminated(
        docs, queries.table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and pack its chunks into sequences.

    A null text yields only the end token, and duplicate rows are each packed. Extra columns are dropped.
    """
    return queries.pack_chunks_with_checksums(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_duplicates),
    ("benchmark_decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, checkpointing each result as Parquet in shared scratch storage."""
    docs = queries.table(spark, sf_dir, "documents")
    checkpoint = None
    for _, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        checkpoint = advance(checkpoint, result) if checkpoint else save(result)
        docs = checkpoint.rows
    return docs
