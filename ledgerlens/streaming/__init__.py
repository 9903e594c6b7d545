"""Structured Streaming jobs: continuous ingestion and incremental daily/weekly totals.

Every job runs with a checkpoint, so a stopped job resumes where it left off; writes
are keyed by micro-batch so that a replayed batch replaces its own output and no row
is lost or repeated. No watermark is used: an entry may be back-dated by months or
carry a mistyped year, and must still count.
"""
