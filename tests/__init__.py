"""Tests for the daytally package."""
