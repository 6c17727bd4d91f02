"""Structured Streaming versions of the daily jobs.

Streams read the landed bronze folders (one folder per run date, written in date
order) with a file source, so arrival order is run-date order and a trigger may
split a day across micro-batches in any way. Exactly-once output comes from
Spark's checkpointed offsets together with the file sink's commit log, or with
batch-id keyed writes in ``foreachBatch``.
"""

from strata.streaming.wells import reject_counts_stream, silver_stream
from strata.streaming.prices import price_stream_upsert

__all__ = ["price_stream_upsert", "reject_counts_stream", "silver_stream"]
