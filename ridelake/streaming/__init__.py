"""Structured Streaming jobs that process each newly landed file in the raw area once."""
