"""Readers and writers for tables, CSV files, saved models and incrementally updated tables."""
