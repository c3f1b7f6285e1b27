"""Read and write WARC 1.1 web archives, including segmented records, chunked bodies and revisit records."""

from ledgersift.llm.warc.reader import read_captures, read_records, reassemble_segments
from ledgersift.llm.warc.writer import write_archives

__all__ = ["read_captures", "read_records", "reassemble_segments", "write_archives"]
