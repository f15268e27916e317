"""Readers for monthly source files, CSV exports and consolidated datasets."""
