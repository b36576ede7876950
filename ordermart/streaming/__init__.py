"""Structured Streaming jobs: file-stream intake, keyed upserts and running totals."""
