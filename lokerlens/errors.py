"""Exceptions that jobs report as user-facing messages instead of stack traces."""


class JobError(Exception):
    """Base class for fatal job errors. The message explains the cause."""


class MissingInput(JobError):
    """Raised when a required input path contains no table."""


class ConcurrentWrite(JobError):
    """Raised when another job modified a stored table while this job was preparing its write."""
