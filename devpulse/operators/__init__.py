"""DataFrame operators: decoding, lookups, rollups, views and analyses."""
