"""Exceptions raised by stockflow jobs."""


class StockflowError(Exception):
    """Base class of the errors raised by this library."""


class MissingInputError(StockflowError):
    """A required file, directory, database or table does not exist."""


class ValidationError(StockflowError):
    """Rows failed validation before being written."""


class ConcurrentWriteError(StockflowError):
    """Another job committed to the warehouse first; none of this job's changes were committed."""


class DatabaseError(StockflowError):
    """A relational database rejected a statement; its transaction was rolled back."""


class SnapshotError(StockflowError):
    """A snapshot is incomplete or does not match its manifest."""
