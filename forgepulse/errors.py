"""Exceptions raised by the jobs."""


class EmptyStageError(RuntimeError):
    """A stage produced no output, so downstream stages must not run."""


class CommitConflictError(RuntimeError):
    """A concurrent writer modified the table while this commit was being prepared."""
