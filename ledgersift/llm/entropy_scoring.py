"""Cross-entropy scoring of texts against character models, using only Spark to distribute the models.

Models within an n-gram limit are broadcast, so each worker holds one copy. Larger models stay distributed:
each chunk of texts sends its distinct n-grams to the matching shards and receives their values. Both
strategies perform the same arithmetic.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, concat_ws, md5

from ledgersift.llm.kneser_ney import (
    CharacterModels,
    NgramBatch,
    lookup_ngrams,
    get_shard_id,
)
from ledgersift.llm.texts import iter_text_chunks
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import MaterializedFrame, advance, save

_CHUNK_BYTES = 1 << 20
# Approximate lookup volume per UDF call, in units of one full chunk against one language.
_ANSWERS_AT_ONCE = 64

# Maps texts, their per-language cross-entropies and their symbol counts to one result per text.
Postprocessor = Callable[[list[str], np.ndarray, np.ndarray], pa.StructArray]


def unique_column_name(rows: DataFrame, prefix: str) -> str:
    """Return a column name that does not collide with any column of `rows`, ignoring case."""
    existing = {name.lower() for name in rows.columns}
    return next(
        name
        for name in (f"{prefix}_{suffix}" for suffix in count())
        if name not in existing
    )


def _group_ngrams_by_shard(
    batch: NgramBatch, shard_count: int
) -> dict[int, np.ndarray]:
    """Map each shard id to the indices of its n-grams in `batch.wanted`, omitting shards with none."""
    shard_ids = get_shard_id(batch.wanted[1], shard_count)
    order = np.argsort(shard_ids, kind="stable")
    unique_ids, starts = np.unique(shard_ids[order], return_index=True)
    return dict(zip(unique_ids.tolist(), np.split(order, starts[1:])))


def _score_texts(
    texts: list[str],
    language_count: int,
    shard_count: int,
    lookup: Callable[[int, np.ndarray], np.ndarray],
    postprocess: Postprocessor,
) -> pa.StructArray:
    batch = NgramBatch(texts)
    values = np.empty((2, language_count, batch.wanted.shape[1]), np.float32)
    for shard_id, indices in _group_ngrams_by_shard(batch, shard_count).items():
        values[..., indices] = lookup(shard_id, batch.wanted[:, indices])
    return postprocess(texts, batch.cross_entropies(values), batch.symbols)


def _decode_texts(rows: pa.Table) -> list[str]:
    return [text for _, chunk in iter_text_chunks(rows["text"]) for text in chunk]


class CrossEntropyScorer:
    """Scores texts against `models`, broadcasting them if they have at most `broadcast_ngrams` n-grams."""

    def __init__(self, models: CharacterModels, broadcast_ngrams: int):
        self.models = models
        self._broadcast = None
        self._scratch = [models.shards]
        if models.ngrams <= broadcast_ngrams:
            table = models.shards.rows.toArrow()
            keys = set(zip(table["edition"].to_pylist(), table["shard"].to_pylist()))
            shards = {
                key: table.filter(
                    (pc.field("edition") == key[0]) & (pc.field("shard") == key[1])
                )
                for key in keys
            }
            spark_context = models.shards.rows.sparkSession.sparkContext
            self._broadcast = spark_context.broadcast(
                (shards, table.schema.empty_table())
            )

    def scored(
        self,
        rows: DataFrame,
        variant: Column,
        name: str,
        schema: str,
        postprocess: Postprocessor,
    ) -> DataFrame:
        """Score each `text` with the row's model `variant` and add the `postprocess` output as column `name`."""
        text = col("text").cast("string")
        variant = variant.cast("int")
        if self._broadcast:
            return rows.withColumn(
                name, self._in_place(schema, postprocess)(text, variant)
            )
        join_key = unique_column_name(rows, "text_key")
        keyed = rows.withColumn(join_key, md5(concat_ws(":", variant, text)))
        texts = keyed.select(
            col(join_key).alias("key"), variant.alias("edition"), text.alias("text")
        )
        results = self._by_joins(texts, schema, postprocess)
        self._scratch.append(results)
        return lookup_join(
            keyed.drop(name),
            results.rows.toDF(join_key, name),
            [join_key],
            "inner",
            results.count,
        ).drop(join_key)

    def _in_place(
        self, schema: str, postprocess: Postprocessor
    ) -> Callable[[Column, Column], Column]:
        broadcast = self._broadcast
        languages = self.models.languages
        shard_count = self.models.shard_count

        def score_variant(texts: pa.Array, variant: int) -> list[pa.StructArray]:
            shards, empty_shard = broadcast.value

            def lookup(shard_id: int, keys: np.ndarray) -> np.ndarray:
                return lookup_ngrams(
                    shards.get((variant, shard_id), empty_shard), languages, *keys
                )

            return [
                _score_texts(chunk, len(languages), shard_count, lookup, postprocess)
                for _, chunk in iter_text_chunks(texts)
            ]

        @arrow_udf(schema)
        def score_texts(texts: pa.Array, variants: pa.Array) -> pa.Array:
            variant_ids = variants.to_numpy()
            if variant_ids.min() == variant_ids.max():
                return pa.concat_arrays(score_variant(texts, variant_ids[0]))
            results = [
                part
                for v in np.unique(variant_ids)
                for part in score_variant(texts.filter(variant_ids == v), v)
            ]
            return pa.concat_arrays(results).take(
                np.argsort(np.argsort(variant_ids, kind="stable"))
            )

        return score_texts

    def _by_joins(
        self, texts: DataFrame, schema: str, postprocess: Postprocessor
    ) -> MaterializedFrame:
        """Compute one `result` per distinct `key` by cogrouping lookup requests with the model shards.

        Requests are salted by `lot` and shards are replicated per salt, so each UDF call handles only one salt's requests.
        """
        languages = self.models.languages
        shard_count = self.models.shard_count
        distinct = save(texts.dropDuplicates(["key"]))
        chunk_count = (
            1
            + (distinct.rows.selectExpr("sum(octet_length(text) + 32)").first()[0] or 0)
            // _CHUNK_BYTES
        )
        salt_count = 1 + chunk_count * len(languages) // (
            shard_count * _ANSWERS_AT_ONCE
        )

        def assign_chunks() -> DataFrame:
            return distinct.rows.selectExpr(
                "*", f"pmod(xxhash64(key), {chunk_count}L) AS chunk"
            ).toDF("key", "edition", "text", "chunk")

        def build_requests(rows: pa.Table) -> pa.Table:
            batch = NgramBatch(_decode_texts(rows))
            shard_indices = _group_ngrams_by_shard(batch, shard_count)
            key_columns = {
                name: pa.repeat(rows[name][0], len(shard_indices))
                for name in ("edition", "chunk")
            }
            payloads = [
                batch.wanted[:, indices].tobytes() for indices in shard_indices.values()
            ]
            return pa.table(
                {**key_columns, "shard": list(shard_indices), "payload": payloads}
            )

        def serve_requests(requests: pa.Table, shard: pa.Table) -> pa.Table:
            requested_keys = (
                np.frombuffer(cell.as_py(), np.uint64).reshape(2, -1)
                for cell in requests["payload"]
            )
            payloads = pa.array(
                [
                    lookup_ngrams(shard, languages, *keys).tobytes()
                    for keys in requested_keys
                ],
                pa.binary(),
            )
            return requests.select(["edition", "chunk", "shard"]).append_column(
                "payload", payloads
            )

        def score_chunk(rows: pa.Table, responses: pa.Table) -> pa.Table:
            payloads = dict(
                zip(responses["shard"].to_pylist(), responses["payload"].to_pylist())
            )

            def lookup(shard_id: int, keys: np.ndarray) -> np.ndarray:
                return np.frombuffer(payloads[shard_id], np.float32).reshape(
                    2, len(languages), keys.shape[1]
                )

            results = _score_texts(
                _decode_texts(rows), len(languages), shard_count, lookup, postprocess
            )
            return pa.table({"key": rows["key"], "result": results})

        message_schema = "edition int, chunk long, shard long, payload binary"
        chunk_keys = ["edition", "chunk"]
        requests = (
            assign_chunks()
            .groupBy(chunk_keys)
            .applyInArrow(build_requests, message_schema)
            .withColumn("lot", col("chunk") % salt_count)
        )
        replicas = self.models.shards.rows.selectExpr(
            "*", f"explode(sequence(0L, {salt_count - 1}L)) AS lot"
        )
        salted_keys = ["edition", "shard", "lot"]
        responses = (
            requests.groupBy(salted_keys)
            .cogroup(replicas.groupBy(salted_keys))
            .applyInArrow(serve_requests, message_schema)
        )
        cogrouped = (
            assign_chunks().groupBy(chunk_keys).cogroup(responses.groupBy(chunk_keys))
        )
        return advance(
            distinct,
            cogrouped.applyInArrow(score_chunk, f"key string, result struct<{schema}>"),
        )

    def discard(self) -> None:
        """Release the models and intermediate results. Scored DataFrames cannot be evaluated afterwards."""
        if self._broadcast:
            self._broadcast.destroy()
        for frame in self._scratch:
            frame.discard()
