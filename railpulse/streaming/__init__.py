"""Structured Streaming forms of the jobs: the version filter with keyed state,
running and daily statistics in update mode, idempotent upserts, and the delay and
statistics jobs with checkpoints."""
