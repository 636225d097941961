"""Structured Streaming jobs over administration records arriving in receipt order.

Every job reads a streaming DataFrame of records (any streaming source with
the record schema) and writes through a sink that tolerates restarts:
Spark's file sink for append-only outputs, or ``foreachBatch`` writers that
put each micro-batch into its own ``batch_id`` partition, so a replayed
batch overwrites exactly what it wrote before.
"""
