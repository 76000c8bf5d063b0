"""Atomic output writers that never expose partial results or delete existing data."""
