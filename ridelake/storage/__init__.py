"""Storage layer: the raw area, date-partitioned tables, named tables and scratch space."""
