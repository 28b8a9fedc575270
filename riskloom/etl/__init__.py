"""Jobs that build and maintain tables: CSV loads, corrections, deduplication and enrichment."""
