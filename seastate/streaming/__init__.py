"""Incremental and streaming forms of the ingest, load and silver jobs.

Streams use Structured Streaming file sources with checkpoints, so a stopped
job resumes where it left off. Writes that must happen exactly once are made
idempotent per micro-batch (a batch rewrites only its own output folder), so
a batch replayed after a failure replaces rather than repeats its rows.
"""
