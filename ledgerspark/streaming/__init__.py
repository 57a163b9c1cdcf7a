"""Structured Streaming jobs that keep ledger summaries and intake current."""
