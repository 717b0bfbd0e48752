"""Structured Streaming jobs over the raw message feeds.

Stateful logic that needs the feed-wide clock runs in ``foreachBatch`` with
state kept as versioned Parquet tables, one version per micro-batch, so that a
restart reloads exactly the state of the last committed batch and a replayed
batch rewrites, rather than duplicates, its output.
"""
