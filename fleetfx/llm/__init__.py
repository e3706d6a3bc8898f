"""Operators for preparing text corpora: filtering, deduplication, encoding, packing, sharding."""
