"""Readers that parse exports from loaded tables, CSV files or workbooks into typed DataFrames."""
