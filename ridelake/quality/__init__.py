"""Data tests, quarantines and audits for published files and their ingestion runs."""
