"""Incremental and streaming maintenance of the tap-derived tables."""
