"""Exceptions that abort a job before it publishes incorrect data."""


class IntegrityError(RuntimeError):
    """Rows or keys are missing or duplicated."""


class ConcurrentWriteError(RuntimeError):
    """A concurrent run modified the table first. Nothing was committed, so it is safe to retry."""


class ConvergenceError(RuntimeError):
    """An iterative algorithm did not converge, so its result would be arbitrary."""
