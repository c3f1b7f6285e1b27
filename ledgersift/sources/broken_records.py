"""Read CSV files in parallel splits even when quoted fields contain line breaks.

A split cannot determine on its own whether its first line starts inside a quoted field. However, lines with
an odd quote count ("odd lines") alternately open and close such fields. A first pass counts them per split,
and a running sum over each file's splits propagates the parity. A line then belongs to the file's
multiline record k if it is, or lies between, odd lines 2k and 2k + 1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, from_csv, lit, rtrim
from pyspark.sql.types import StringType, StructField, StructType

from ledgersift.functions.csv_text import (
    closes_multiline_field,
    has_odd_quote_count,
    opens_multiline_field,
)
from ledgersift.functions.formulas import aggregate, extend, value_if, quoted
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

_SPLIT_KEY = ["file", "split"]
_HAS_TEXT = r"line RLIKE r'\S'"


def _splits(lines_df: DataFrame) -> DataFrame:
    """Return each split's `odd_lines` count, the preceding count `odd_before`, and its file's `is_regular` flag.

    A file is regular if its odd lines alternately open and close fields and its header is a single line.
    Only odd lines are shuffled as individual rows, and without their text.
    """
    is_plain_header = r"NOT is_odd AND NOT line RLIKE r'\r.'"
    markers_df = aggregate(
        extend(lines_df, {"odd_place": value_if("is_odd", "place")}),
        [*_SPLIT_KEY, "odd_place"],
        {
            "opens": f"bool_or(is_odd AND {opens_multiline_field('line')})",
            "closes": f"bool_or(is_odd AND {closes_multiline_field('line')})",
            "first_text": f"min({value_if(f'split = 0 AND {_HAS_TEXT}', 'place')})",
            "first_unlike_header": f"min({value_if(f'split = 0 AND NOT ({is_plain_header})', 'place')})",
        },
    )
    numbered_df = extend(
        markers_df,
        {"turn": "count(odd_place) OVER (PARTITION BY file, split ORDER BY odd_place)"},
    )
    split_aggs = {
        "odd_lines": "count(odd_place)",
        "fits_from_outside": "bool_and(turn = 0 OR IF(turn % 2 = 1, opens, closes))",
        "fits_from_inside": "bool_and(turn = 0 OR IF(turn % 2 = 1, closes, opens))",
        "has_odd_header": "(min(first_text) = min(first_unlike_header)) IS TRUE",
    }
    prefix_sum = {
        "odd_before": "sum(odd_lines) OVER (PARTITION BY file ORDER BY split) - odd_lines"
    }
    is_valid = "IF(odd_before % 2 = 0, fits_from_outside, fits_from_inside) AND NOT has_odd_header"
    is_regular = f"bool_and({is_valid}) OVER (PARTITION BY file) AND sum(odd_lines) OVER (PARTITION BY file) % 2 = 0"
    splits_df = extend(aggregate(numbered_df, _SPLIT_KEY, split_aggs), prefix_sum)
    return splits_df.selectExpr(
        *_SPLIT_KEY, "odd_lines", "odd_before", f"{is_regular} AS is_regular"
    )


def _reassemble_records(lines_df: DataFrame) -> DataFrame:
    """Reassemble records from lines annotated with their split's `odd_before`, dropping file headers."""
    running_window = (
        "OVER (PARTITION BY file, split ORDER BY place ROWS UNBOUNDED PRECEDING)"
    )
    window_exprs = {
        "odd_above": f"odd_before + count_if(is_odd) {running_window} - int(is_odd)",
        "is_header": f"split = 0 AND count_if({_HAS_TEXT}) {running_window} <= 1",
    }
    body_df = extend(lines_df, window_exprs).filter("NOT is_header")
    is_multiline = "(is_odd OR odd_above % 2 = 1)"
    fragments_df = extend(body_df.filter(is_multiline), {"record": "odd_above DIV 2"})
    concat_lines = {
        "line": r"array_join(array_sort(collect_list(struct(split, place, line))).line, '\n')"
    }
    merged_df = aggregate(fragments_df, ["file", "record", "folders"], concat_lines)
    return (
        body_df.filter(f"NOT {is_multiline}")
        .select("line", "folders")
        .union(merged_df.select("line", "folders"))
    )


class MultilineRecordReader:
    """Reads multiline CSV records from a text source with LF-terminated lines. The constructor runs the first pass."""

    def __init__(self, text: DataFrame):
        self._folders = [name for name in text.columns if name != "value"]
        partition_values = ", ".join(
            f"string({quoted(name)})" for name in self._folders
        )
        self._lines = text.selectExpr(
            "_metadata.file_path AS file",
            "_metadata.file_block_start AS split",
            "monotonically_increasing_id() AS place",
            "value AS line",
            f"{has_odd_quote_count('value')} AS is_odd",
            f"CAST(array({partition_values}) AS ARRAY<STRING>) AS folders",
        )
        self._splits = save(_splits(self._lines))
        irregular_df = (
            self._splits.rows.filter("NOT is_regular").select("file").distinct()
        )
        self.irregular_files = [row.file for row in irregular_df.collect()]

    def parsed(self, header: Sequence[str], dialect: Mapping[str, str]) -> DataFrame:
        """Parse all regular files into string columns, followed by their partition columns.

        Only splits containing a header or part of a multiline record are shuffled, to sort their lines.
        The result is materialized eagerly, since a later filter or setting could change the split boundaries.
        """

        def filter_by_split(condition: str) -> DataFrame:
            splits_df = self._splits.rows.filter(f"is_regular AND {condition}").select(
                *_SPLIT_KEY, "odd_before"
            )
            return lookup_join(
                self._lines, splits_df, _SPLIT_KEY, "inner", self._splits.count
            )

        is_plain = "(split > 0 AND odd_lines = 0 AND odd_before % 2 = 0)"
        records_df = (
            filter_by_split(is_plain)
            .select("line", "folders")
            .union(_reassemble_records(filter_by_split(f"NOT {is_plain}")))
        )
        schema = StructType([StructField(name, StringType()) for name in header])
        fields = from_csv(rtrim("line", lit("\r")), lit(schema.json()), dict(dialect))
        partition_cols = [
            col("folders")[index].alias(name)
            for index, name in enumerate(self._folders)
        ]
        data_cols = [
            col("fields")[name].alias(name)
            for name in header
            if name not in self._folders
        ]
        return save(
            records_df.filter(_HAS_TEXT)
            .withColumn("fields", fields)
            .select(*data_cols, *partition_cols)
        ).rows

    def discard(self) -> None:
        self._splits.discard()
