"""Data-quality audits of the source tables, across all domains."""
