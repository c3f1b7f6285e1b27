"""Structured Streaming jobs over a live ledger.

Transfers can arrive weeks late and must still be counted, so no job uses a watermark. State is retained
indefinitely, either as constant-size entries in RocksDB or in tables that are read by time range. Results
are independent of arrival order, batching and restarts, and match a batch run over the same rows.
"""
