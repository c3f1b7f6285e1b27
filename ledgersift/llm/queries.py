"""Run the corpus operators with their production parameters on a folder of Parquet tables.

The folder contains whichever of `documents`, `labels`, `benchmark`, `pages` and `embeddings` a query needs.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length

from ledgersift.llm import decontamination, embeddings, packing, sharding, simhash, warc
from ledgersift.llm.language import LanguageIdentifier, fit_language_identifier
from ledgersift.llm.main_text import main_text
from ledgersift.llm.quality import fit_quality_classifier
from ledgersift.llm.toxicity import ToxicityClassifier, fit_toxicity_classifier
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import ScratchFolder

COSINE_THRESHOLD = 0.93
TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3
NUM_SHARDS = 8
CONTEXT_LENGTH = 4096
TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Check fold membership using the CRC-32 of the id as a string. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def _is_language_holdout() -> Column:
    return _is_in_fold(2, 4)


def _is_label_holdout() -> Column:
    return _is_in_fold(0, 5)


def fit_corpus_language_identifier(documents: DataFrame) -> LanguageIdentifier:
    """Fit the language identifier on the 75% training split of the documents."""
    return fit_language_identifier(documents.filter(~_is_language_holdout()))


def fit_corpus_toxicity_classifier(
    documents: DataFrame, labels: DataFrame
) -> ToxicityClassifier:
    """Fit the toxicity classifier on the 80% training split of the labels. Conflicting labels resolve to toxic."""
    train_labels_df = (
        labels.filter(~_is_label_holdout()).select("doc_id", "toxic").dropna()
    )
    deduped_labels_df = train_labels_df.groupBy("doc_id").agg(
        F.max("toxic").alias("toxic")
    )
    texts_df = documents.select("doc_id", "text")
    return fit_toxicity_classifier(
        lookup_join(
            texts_df, deduped_labels_df, ["doc_id"], "inner", train_labels_df.count()
        )
    )


def pack_chunks_with_checksums(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return packed chunks with their token ids and checksums. `tokenizer_dir` defaults to $TOKENIZER_DIR."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    chunks_df = packing.pack_documents(
        documents, tokenizer_path, EOS_TOKEN_ID, CONTEXT_LENGTH
    )
    checksum = packing.ids_checksum(col("ids"), col("length")).alias("ids_crc32")
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language and flag documents that match no known language."""
    documents = table(spark, folder, "documents")
    predictions_df = fit_corpus_language_identifier(documents).identify(
        documents.select("doc_id", "text")
    )
    return predictions_df.select(
        "doc_id", _is_language_holdout().alias("held_out"), "prediction.*"
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to WARC archives, read them back, and return each payload's metadata."""
    archive_path = f"{ScratchFolder(spark).path}/archives"
    warc.write_archives(table(spark, folder, "pages"), archive_path)
    return warc.read_captures(spark, archive_path).selectExpr(
        "page_id",
        "bigint(length(payload)) AS payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
        "problem",
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Link each vector to same-label near duplicates by cosine similarity, and return the resulting groups."""
    return embeddings.near_duplicate_vectors(
        table(spark, folder, "embeddings"), COSINE_THRESHOLD
    )


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shuffle documents uniformly into equal shards, returning each one's position and post-shuffle checksum."""
    documents = table(spark, folder, "documents").select("doc_id", "text")
    text_bytes_expr = "binary(coalesce(text, ''))"
    return sharding.shuffle_into_shards(documents, NUM_SHARDS).selectExpr(
        "doc_id",
        f"length({text_bytes_expr}) + 1L AS size",
        f"crc32({text_bytes_expr}) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def simhash_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    return simhash.find_near_duplicate_groups(
        table(spark, folder, "documents")
    ).selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    documents = table(spark, folder, "documents")
    benchmark = table(spark, folder, "benchmark")
    return decontamination.flag_contaminated(documents, benchmark)


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_chunks_with_checksums(table(spark, folder, "documents")).drop("ids")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    texts_df = table(spark, folder, "pages").select(
        "page_id", "url", main_text(col("html")).alias("text")
    )
    return texts_df.withColumn("n_chars", length("text").cast("long"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    documents = table(spark, folder, "documents")
    score = fit_corpus_toxicity_classifier(
        documents, table(spark, folder, "labels")
    ).score(col("text"))
    scored_df = documents.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the probability that each document is high quality, fitting on the 80% training split of the labels."""
    documents = table(spark, folder, "documents")
    labels = table(spark, folder, "labels")
    score = fit_quality_classifier(
        documents, labels.filter(~_is_label_holdout())
    ).score(col("text"))
    scored_df = documents.select(
        "doc_id", _is_label_holdout().alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= QUALITY_THRESHOLD).cast("int")
    )
