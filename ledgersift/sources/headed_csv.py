"""Read CSV files that may differ in column order and may contain multiline quoted fields."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id, when, xxhash64

from ledgersift.functions.csv_text import opens_multiline_field
from ledgersift.functions.formulas import aggregate
from ledgersift.sources.broken_records import MultilineRecordReader
from ledgersift.sources.folders import escape_glob

_DIALECT = {"escape": '"'}


def _detect_layouts(text_df: DataFrame, key_column: str) -> DataFrame:
    """Group `files` by header and by whether they contain multiline records (`spans_lines`), in one parallel scan."""
    lines_df = text_df.select(
        col("_metadata.file_path").alias("file"),
        when(col("value").contains(key_column), xxhash64("value")).alias("header"),
        (col("value").contains('"') & expr(opens_multiline_field("value"))).alias(
            "is_open"
        ),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("place"),
    )
    layout_aggs = {
        "header": "min_by(header, IF(block = 0 AND header IS NOT NULL, place, NULL))",
        "spans_lines": "bool_or(is_open)",
    }
    return aggregate(
        aggregate(lines_df, ["file"], layout_aggs),
        list(layout_aggs),
        {"files": "collect_list(file)"},
    )


def _to_glob_patterns(files: Sequence[str]) -> list[str]:
    return [escape_glob(unquote(file)) for file in files]


def read_by_layout(
    spark: SparkSession, paths: Sequence[str], key_column: str, **options: str
) -> Iterator[DataFrame]:
    """Yield the CSV files at `paths` as untyped DataFrames grouped by header, which should include `key_column`.

    Files are split across tasks by size, even if they contain multiline fields. A multiline file falls back
    to a single task only if it also has malformed quoting or bare carriage returns as line endings.
    """

    def read_csv(csv_paths: Sequence[str], multiline: bool) -> DataFrame:
        # With enforceSchema off, a mismatched header raises an error instead of being read by position.
        reader = spark.read.options(
            header=True, enforceSchema=False, **_DIALECT, **options
        )
        return reader.csv(list(csv_paths), multiLine=multiline)

    layouts = _detect_layouts(
        spark.read.options(**options).text(list(paths)), key_column
    ).collect()
    if len(layouts) <= 1 and not any(layout.spans_lines for layout in layouts):
        yield read_csv(paths, multiline=False)
        return
    for layout in layouts:
        patterns = _to_glob_patterns(layout.files)
        if not layout.spans_lines:
            yield read_csv(patterns, multiline=False)
            continue
        record_reader = MultilineRecordReader(
            spark.read.options(**options).text(patterns, lineSep="\n")
        )
        if record_reader.irregular_files:
            yield read_csv(
                _to_glob_patterns(record_reader.irregular_files), multiline=True
            )
        for sample_file in sorted(
            set(layout.files) - set(record_reader.irregular_files)
        )[:1]:
            header = (
                spark.read.options(header=True, **_DIALECT)
                .csv(_to_glob_patterns([sample_file]))
                .columns
            )
            yield record_reader.parsed(header, _DIALECT)
        record_reader.discard()
