"""Tests for the ridelake library."""
