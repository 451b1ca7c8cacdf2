"""Exceptions that fail a job with an actionable error message."""


class InputError(ValueError):
    """Raised when an input is missing or contains no usable data."""


class SizeLimitError(ValueError):
    """Raised when data that must fit in one process, such as a model's label list, is too large."""
