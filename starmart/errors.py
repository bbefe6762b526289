"""Exceptions for job errors that the caller can fix."""


class JobPreconditionError(ValueError):
    """Raised when running a job as requested would produce incorrect results. No data has been written."""


class SchemaMismatchError(JobPreconditionError):
    """Raised when an extract is missing a declared column or a column has the wrong type."""
