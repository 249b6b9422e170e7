"""Exceptions raised to fail a job rather than produce a misleading result."""


class LogSieveError(Exception):
    """Base class for errors with a user-facing message."""


class InvalidOptionError(LogSieveError, ValueError):
    """Raised when a job receives an invalid option."""


class MissingInputError(LogSieveError):
    """Raised when there are no logs, labels or windows to process."""


class UnusableModelError(LogSieveError):
    """Raised when a missing or corrupt model would cause the detector to miss anomalies or crash."""
