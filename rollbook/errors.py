"""Exceptions raised when a job aborts."""


class JobError(Exception):
    """A job stopped on purpose, and left its inputs as they were."""


class MissingColumnsError(JobError):
    """An input is missing a required column."""


class NoInput(JobError):
    """There are no input files left to process."""


class InvalidInputError(JobError):
    """An input is corrupt or contains a value that a strict read rejects."""


class OutputExistsError(JobError):
    """A backup or table already exists at the output location."""


class ReconciliationError(JobError):
    """A rewritten table failed reconciliation and was not published."""
