"""Batch jobs that compose operators to transform input tables and write the results."""
