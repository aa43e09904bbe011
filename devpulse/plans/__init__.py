"""End-to-end jobs: read the landed tables, write tables, return results."""
