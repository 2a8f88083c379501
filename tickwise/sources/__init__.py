"""Readers of the raw feeds, and the clean tables derived from them."""
