"""Structured Streaming jobs: the daily-count rollup and survey enrichment."""
