"""Incremental and snapshot-consistent extracts."""
