"""Errors that stop a job before it changes its target."""


class MissingInputError(FileNotFoundError):
    """A required input file, lake partition or table does not exist."""


class RejectedRowsError(ValueError):
    """A build in strict mode found rows that cannot be converted."""


class ConvergenceError(RuntimeError):
    """An iterative job is stuck in a cycle and cannot converge."""
