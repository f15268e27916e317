"""Generic DataFrame operators shared by the trip jobs, with no trip-specific logic."""
