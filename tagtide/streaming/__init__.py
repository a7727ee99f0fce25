"""Structured Streaming jobs that incrementally update tiers and reports, including for arbitrarily late posts."""
