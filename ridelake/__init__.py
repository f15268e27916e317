"""Ridelake: land, load, test and analyse monthly trip records with Spark."""

__version__ = "0.1.0"
