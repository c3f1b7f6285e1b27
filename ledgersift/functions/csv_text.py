"""SQL expressions for parsing individual CSV lines whose schema depends on their file's header.

`from_csv` requires one schema for all rows and silently repairs malformed quoting, so it can neither
parse these lines nor identify which to reject. The regexes use possessive quantifiers: matching never
backtracks, and runs in linear time and constant stack space for fields of any length.
"""

from __future__ import annotations

_QUOTED_TEXT = r'[^"]*+(?:""[^"]*+)*+'
_FIELD = rf'(?:"{_QUOTED_TEXT}"|[^",]*+)'
# CSV readers treat a quote inside an unquoted field as a literal character.
_LENIENT_FIELD = rf'(?:"{_QUOTED_TEXT}"|(?!")[^,]*+)'


def has_odd_quote_count(line: str) -> str:
    """Check for an odd number of quotes, as found on the first and last lines of a multiline record."""
    return f"""(octet_length({line}) - octet_length(replace({line}, '"'))) % 2 = 1"""


def opens_multiline_field(line: str) -> str:
    """Check whether the first line of a record ends inside a quoted field."""
    return rf"""{line} RLIKE r'\A(?:{_LENIENT_FIELD},)*+"{_QUOTED_TEXT}\z'"""


def closes_multiline_field(line: str) -> str:
    """Check whether a line that starts inside a quoted field completes a well-formed record."""
    return rf"""{line} RLIKE r'\A{_QUOTED_TEXT}"(?:,{_FIELD})*+\r?\z'"""


def split_raw_fields(line: str) -> str:
    """Split a line into fields, preserving their quotes. Return null if the quoting is malformed."""
    is_well_formed = rf"{line} RLIKE r'\A{_FIELD}(?:,{_FIELD})*+\z'"
    extracted_fields = f"IF({is_well_formed}, regexp_extract_all({line} || ',', r'({_FIELD}),', 1), NULL)"
    return f"""IF(contains({line}, '"'), {extracted_fields}, split({line}, ','))"""


def unquote_field(field: str) -> str:
    """Strip a raw field's enclosing quotes and unescape inner quotes. Return null if it is empty."""
    unquoted = f"""replace(substring({field}, 2, length({field}) - 2), '""', '"')"""
    return f"""nullif(IF(startswith({field}, '"'), {unquoted}, {field}), '')"""
