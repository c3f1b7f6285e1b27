"""Read files of any size as byte streams inside tasks, on any file system that Spark supports.

Spark's `binaryFile` source loads a whole file into one row. The text source streams instead, and with
Hadoop's `PassthroughCodec` it neither decompresses a file nor splits it across tasks. The resulting
"lines" are the raw bytes in order, with the line separators removed.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

# This byte occurs at the end of every WARC record and about once per 256 bytes of compressed data.
_SEPARATOR = b"\r"


def _passthrough_codec_options(suffix: str) -> dict[str, str]:
    """Return options that enable the passthrough codec for `suffix`. Hadoop's shaded client uses a relocated key."""
    return {
        "io.compression.codecs": "org.apache.hadoop.io.compress.PassthroughCodec",
        "io.compress.passthrough.extension": suffix,
        "org.apache.hadoop.shaded.io.compress.passthrough.extension": suffix,
    }


def read_file_chunks(
    spark: SparkSession, path: str, suffixes: Sequence[str]
) -> DataFrame:
    """Read files as chunks with columns `file`, `size` and `piece`. Files not matching `suffixes` are one chunk.

    Do not shuffle the result before `open_files`: row order is the only record of each chunk's position.
    """
    file_name = col("_metadata.file_name")
    metadata_cols = ["_metadata.file_path AS file", "_metadata.file_size AS size"]
    whole_files = spark.read.load(path, "binaryFile", recursiveFileLookup=True)
    for suffix in suffixes:
        whole_files = whole_files.filter(~file_name.endswith(suffix))
    chunks = whole_files.selectExpr(*metadata_cols, "content AS piece")
    for suffix in suffixes:
        reader = spark.read.options(
            **_passthrough_codec_options(suffix), recursiveFileLookup=True
        )
        lines = reader.text(path, lineSep=_SEPARATOR.decode()).filter(
            file_name.endswith(suffix)
        )
        chunks = chunks.union(lines.selectExpr(*metadata_cols, "binary(value)"))
    return chunks


class _ChunkStream(io.RawIOBase):
    """A byte stream over consecutive batches of chunks, with separators restored, limited to `size` bytes."""

    def __init__(self, batches: Iterator[pa.RecordBatch], size: int):
        self._runs = batches
        self._left = size
        self._current = io.BytesIO()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while not (bytes_read := self._current.readinto(buffer)) and (
            batch := next(self._runs, None)
        ):
            data = _SEPARATOR.join(
                [*batch["piece"].to_numpy(zero_copy_only=False), b""]
            )[: self._left]
            self._left, self._current = self._left - len(data), io.BytesIO(data)
        return bytes_read


def _runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches at file boundaries."""
    for batch in batches:
        ends = pc.run_end_encode(batch["file"]).run_ends.to_pylist()
        yield from (batch[start:end] for start, end in zip([0, *ends], ends))


def open_files(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, io.BufferedReader]]:
    """Yield (path, stream) for each file in a `read_file_chunks` partition. Consume each stream before advancing."""
    for (path, size), file_batches in groupby(
        _runs(batches), lambda b: (b["file"][0].as_py(), b["size"][0].as_py())
    ):
        yield path, io.BufferedReader(_ChunkStream(file_batches, size))
