"""Exceptions raised when a job's input is missing or invalid."""


class JobError(Exception):
    """Base class for user-correctable job errors. The message explains the fix."""


class MissingInputError(JobError):
    """A table, file or saved model does not exist."""


class UnusableInputError(JobError):
    """An input exists but lacks required columns or rows."""
