"""Exceptions raised by jobs."""


class InputError(ValueError):
    """Raised when a job is given an unusable directory, before anything is written."""


class IntegrityError(RuntimeError):
    """Raised when data fails a job's integrity check."""
