"""Readers for manifests, tar archives, JSON shards, store documents and dataset tables."""
