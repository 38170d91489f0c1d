"""Keyed message topics: encode, publish, consume and merge customer records."""
