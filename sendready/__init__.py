"""sendready: pre-send quality checks, repair and gating of campaign audiences on Spark.

The package validates replicated marketing tables (freshness, source/warehouse
parity, duplicates, missing emails, consent), builds a clean audience with an
audit of every removed row, publishes it as a mirror, verifies the landing and
derives a HOLD/RELEASE decision per campaign.  Everything is expressed with the
DataFrame API so Catalyst plans the joins, aggregations and shuffles.

Layout:
    sources/    declared table schemas, export-line parsing, CSV parts, versioned tables
    functions/  column expressions shared by every job (liveness, consent, parsing)
    operators/  reusable DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs, one function per report or table
    streaming/  Structured Streaming forms of the log-driven jobs
"""

__all__ = ["session", "jobs"]
