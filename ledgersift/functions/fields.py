"""SQL expressions for strict parsing of the ledger's text fields. An unparseable value fails the job."""

from __future__ import annotations

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

UNKNOWN = "UNK"
UNKNOWN_CODE = -1
# Whether both accounts in a transfer have the same owner.
SELF_FLAG_CODES = {"Y": 1, "N": 0, UNKNOWN: UNKNOWN_CODE}

_TIME_PATTERN = r"\A([01]?[0-9]|2[0-3]):[0-5]?[0-9]:[0-5]?[0-9]\z"


def _raise_parse_error(column: str) -> str:
    display_value = f"coalesce(CAST({column} AS STRING), 'NULL')"
    return f"raise_error(concat('Unparseable {column}: ', {display_value}))"


def _try_cast_int(column: str) -> str:
    return f"try_cast(CAST({column} AS STRING) AS INT)"


def require_non_null(column: str) -> str:
    """Return an already typed value unchanged, failing on null."""
    return f"coalesce({column}, {_raise_parse_error(column)})"


def day_number(column: str) -> str:
    """Parse a required integer day number."""
    return f"coalesce({_try_cast_int(column)}, {_raise_parse_error(column)})"


def parse_time_to_seconds(column: str) -> str:
    """Parse a time from 00:00:00 to 23:59:59 into seconds since midnight."""
    hours = f"int(substring_index({column}, ':', 1))"
    minutes = f"int(substring_index(substring_index({column}, ':', 2), ':', -1))"
    seconds = f"int(substring_index({column}, ':', -1))"
    total_seconds = f"{hours} * {SECONDS_PER_HOUR} + {minutes} * 60 + {seconds}"
    return f"IF({column} RLIKE r'{_TIME_PATTERN}', {total_seconds}, {_raise_parse_error(column)})"


def channel_code(column: str) -> str:
    """Parse the channel as an integer, so that 03 and 3 map to the same channel."""
    unknown_code = f"IF(CAST({column} AS STRING) = '{UNKNOWN}', {UNKNOWN_CODE}, NULL)"
    return f"coalesce({unknown_code}, {_try_cast_int(column)}, {_raise_parse_error(column)})"


def optional_number(column: str) -> str:
    """Parse a nullable double. NaN becomes null, since Spark would sort it above every other value."""
    parsed = f"coalesce(try_cast({column} AS DOUBLE), {_raise_parse_error(column)})"
    return f"IF({column} IS NULL, NULL, nanvl({parsed}, NULL))"


def self_flag_code(column: str) -> str:
    """Map an ownership flag to its integer code, or null if the value is not recognized."""
    cases = " ".join(
        f"WHEN '{flag}' THEN {code}" for flag, code in SELF_FLAG_CODES.items()
    )
    return f"CASE {column} {cases} END"
