"""Exceptions raised when a job cannot continue. Each message fully describes the problem."""


class JobError(Exception):
    """Base class for all job errors."""


class UsageError(JobError, ValueError):
    """A job's arguments are missing or incompatible."""


class MissingTableError(JobError, LookupError):
    """The table does not exist, as opposed to being unreachable or unreadable."""


class SchemaMismatchError(JobError, ValueError):
    """The data's columns do not match the table's declared schema."""


class PrimaryKeyError(JobError, ValueError):
    """Input rows have a null or duplicate primary key."""


class EmptyDimensionError(JobError, RuntimeError):
    """A required dimension table has no valid keys."""


class ConcurrentWriteError(JobError, RuntimeError):
    """Another job modified the state after this one read it. Nothing was committed; retry."""
