"""Parse and validate CSV extracts, given as one row per line: `file_id`, `line_no` and `raw_line`.

Each file's header is joined to its data lines, so parallelism is independent of file boundaries: one
large file is parsed by many tasks, and many small files by a few.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame

from ledgersift import schemas
from ledgersift.functions.csv_text import unquote_field, split_raw_fields
from ledgersift.functions.formulas import aggregate, extend, named, value_if
from ledgersift.scaling.joins import lookup_join
from ledgersift.sources.scratch import save

LINE_KEY = ["file_id", "line_no"]


def _full_match_sql(column: str, pattern: str) -> str:
    return rf"coalesce({column}, '') RLIKE r'\A(?:{pattern})\z'"


_DAY_PATTERN = "[0-9]{1,9}"
# Maps each rejection reason to the predicate a line must satisfy, in evaluation order.
TRANSFER_CHECKS = {
    "bad_amount": _full_match_sql("txn_amt", "|-?[0-9]+([.][0-9]+)?"),
    "bad_date": _full_match_sql("txn_date", _DAY_PATTERN),
    "bad_time": _full_match_sql("txn_time", "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"),
    "bad_channel": _full_match_sql("channel_type", "UNK|[0-9]{1,9}"),
}
ALERT_CHECKS = {
    "bad_account": "acct IS NOT NULL",
    "bad_date": _full_match_sql("event_date", _DAY_PATTERN),
}


def _parse_headers(lines: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Return the field count and column positions of files whose header has each schema column exactly once."""
    names_expr = (
        f"transform({split_raw_fields('raw_line')}, field -> {unquote_field('field')})"
    )
    headers_df = lines.filter("line_no = 1").selectExpr(
        "file_id", f"{names_expr} AS names"
    )
    is_valid_header = " AND ".join(
        f"size(filter(names, name -> name = '{name}')) = 1" for name in schema
    )
    position_exprs = {
        f"{name}_at": f"int(array_position(names, '{name}'))" for name in schema
    }
    return headers_df.filter(is_valid_header).select(
        "file_id", *named({"width": "size(names)", **position_exprs})
    )


def parse_extracts(
    lines: DataFrame, schema: Mapping[str, str], checks: Mapping[str, str]
) -> DataFrame:
    """Parse and validate every data line.

    Accepted lines have their fields cast to `schema`; rejected lines have `reason` and `raw_line` instead.
    Whitespace is not trimmed, empty fields become null, and columns outside the schema are ignored.
    """
    headers = save(_parse_headers(lines, schema))
    records_df = lookup_join(
        lines.filter("line_no > 1"), headers.rows, ["file_id"], "left", headers.count
    )
    records_df = extend(records_df, {"fields": split_raw_fields("raw_line")})
    records_df = extend(
        records_df,
        {name: unquote_field(f"get(fields, {name}_at - 1)") for name in schema},
    )
    all_checks = {
        "bad_header": "width IS NOT NULL",
        "malformed": "array_size(fields) <=> width",
        **checks,
    }
    when_clauses = " ".join(
        f"WHEN NOT ({predicate}) THEN '{reason}'"
        for reason, predicate in all_checks.items()
    )
    output_exprs = {
        "raw_line": value_if("reason IS NOT NULL", "raw_line"),
        **{
            name: value_if("reason IS NULL", f"try_cast({name} AS {dtype})")
            for name, dtype in schema.items()
        },
    }
    return extend(records_df, {"reason": f"CASE {when_clauses} END"}).select(
        *LINE_KEY, "reason", *named(output_exprs)
    )


def parse_transfer_extracts(lines: DataFrame) -> DataFrame:
    """Parse and validate transfer lines. Null accounts, unexpected flags and unknown currencies are accepted."""
    return parse_extracts(lines, schemas.TRANSFERS, TRANSFER_CHECKS)


def parse_alert_extracts(lines: DataFrame) -> DataFrame:
    """Parse and validate alert lines."""
    return parse_extracts(lines, schemas.ALERTS, ALERT_CHECKS)


def accepted_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the valid, typed rows with their source file and line number."""
    return parsed_df.filter("reason IS NULL").drop("reason", "raw_line")


def rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the invalid lines, each with the reason for its first failed check."""
    return parsed_df.filter("reason IS NOT NULL").select(
        *LINE_KEY, "reason", "raw_line"
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file to the lowest `file_id` with the same header and data lines, ignoring line order.

    A file's fingerprint is the sum of its lines' SHA-256 digests, computed over four 60-bit chunks. The
    sum is order-independent, sensitive to duplicate lines and supports partial aggregation, so no file
    has to be sorted or collected.
    """
    digests_df = extend(
        lines, {"digest": "sha2(IF(line_no = 1, 'header:', 'line:') || raw_line, 256)"}
    )
    chunk_sums = (
        f"sum(CAST(bigint(conv(substring(digest, {start}, 15), 16, 10)) AS DECIMAL(28)))"
        for start in range(1, 61, 15)
    )
    file_exprs = {
        "data_lines": "count_if(line_no <> 1)",
        "fingerprint": f"concat_ws(':', {', '.join(chunk_sums)})",
    }
    files = save(aggregate(digests_df, ["file_id"], file_exprs))
    originals_df = aggregate(
        files.rows, ["fingerprint"], {"original_file_id": "min(file_id)"}
    )
    return lookup_join(
        files.rows, originals_df, ["fingerprint"], lookup_size=files.count
    ).selectExpr(
        "file_id",
        "data_lines",
        "original_file_id",
        "file_id <> original_file_id AS is_resent",
    )
