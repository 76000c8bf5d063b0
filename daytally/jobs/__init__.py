"""Batch jobs that validate inputs, run query plans and write the results."""
