"""Operators for preparing text corpora: filtering, deduplication, scanning, packing and sharding."""
