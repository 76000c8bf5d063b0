"""Exceptions that callers are expected to handle."""


class InputError(ValueError):
    """An input is missing, empty or malformed, so the job cannot produce a reliable result."""
