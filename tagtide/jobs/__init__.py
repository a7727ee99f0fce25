"""Idempotent batch jobs for staging, tier loading, serving and maintenance."""
