"""Stored tables updated incrementally with Structured Streaming.

By default, late rows are always accepted, so state is retained indefinitely. Jobs that keep per-row state accept
`max_late_days`, which bounds their state and drops rows that arrive later than that; set it before the first
run. Use the RocksDB state store, as `rosterflow.session` does, to keep state on disk rather than on the heap.
"""
