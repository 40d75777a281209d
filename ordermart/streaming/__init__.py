"""Structured Streaming jobs: incremental ingest, running checks and running reports.

Each job reads tables as streams of appended files, keeps its progress in a
checkpoint folder, and writes every micro-batch to an idempotent sink, so a
restarted query neither loses nor repeats results.
"""
