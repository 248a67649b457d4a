"""Exceptions raised by reelmart jobs."""


class ReelmartError(Exception):
    """Base class for all reelmart exceptions."""


class MissingInputError(ReelmartError):
    """A required file, directory, table or column is missing or only partially written."""


class DuplicateKeyError(ReelmartError):
    """A write was rejected because it would violate a unique key constraint."""


class OutputExistsError(ReelmartError):
    """A write was rejected because the target table or directory exists and may not be modified."""


class StepFailedError(ReelmartError):
    """A pipeline run failed at ``step``; the original exception is chained as the cause."""

    def __init__(self, step: str, cause: Exception):
        super().__init__(f"step {step} failed: {cause}")
        self.step = step
