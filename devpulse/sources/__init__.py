"""Landed tables, feed pages and the raw event topic."""
