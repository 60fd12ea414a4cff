"""Incremental jobs on Structured Streaming.

Each job keeps its running aggregate in Spark's state store (restored from
the query's checkpoint location after a stop) and runs in update mode: after
every micro-batch, the keys whose aggregate changed are written with their
new running values, and every few batches all keys are written as a snapshot
that starts a new epoch (see ``changes``).  The current result is the latest
value per key in the last snapshot and the change sets after it, so a stop
and restart neither loses nor double-counts rows, and reads stay bounded.
"""
