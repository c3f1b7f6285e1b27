"""Join per-document results back to the source documents.

The join key is `doc_id` plus a hash of the text, so results match the correct rows even when IDs
are null or duplicated. No helper columns are added to the caller's DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, xxhash64

from ledgersift import settings

DOCUMENT_KEY = ("doc_id", "text_hash")


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the key columns and text of each document."""
    text = col("text").cast("string")
    return documents.select(
        col("doc_id").cast("long"), xxhash64(text).alias("text_hash"), text
    )


def semi_join_keys(documents: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the documents whose key is in `keys`. `key_count` is a measured upper bound on the number of keys."""
    return _filter_by_keys(documents, keys, key_count, "left_semi")


def anti_join_keys(documents: DataFrame, keys: DataFrame, key_count: int) -> DataFrame:
    """Return the documents whose key is not in `keys`."""
    return _filter_by_keys(documents, keys, key_count, "left_anti")


def _filter_by_keys(
    documents: DataFrame, keys: DataFrame, key_count: int, how: str
) -> DataFrame:
    """Filter by key, broadcasting small key sets to avoid shuffling text. A shuffle spreads duplicate texts by ID."""
    keys = keys.select(*DOCUMENT_KEY)
    if key_count <= settings.broadcast_rows(documents.sparkSession):
        keys = broadcast(keys)
    same_id = documents["doc_id"].cast("long").eqNullSafe(keys["doc_id"])
    same_text = xxhash64(documents["text"].cast("string")) == keys["text_hash"]
    return documents.join(keys, same_id & same_text, how)
