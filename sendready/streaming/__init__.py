"""Structured Streaming forms of the log-driven jobs.

Each stream keeps its aggregation state in the checkpoint and writes the rows
a micro-batch updated to an update log, committed once per batch id: a
replayed batch that was already committed writes nothing, so replays never
duplicate rows, and a restart continues from the checkpoint.  The current result is the latest row per key
across the log, which is also what the batch form of each job returns.
"""
