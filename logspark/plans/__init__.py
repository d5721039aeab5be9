"""Whole jobs: traffic reports, request listings, incremental loads and table migrations."""
