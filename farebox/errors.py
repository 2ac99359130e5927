"""Non-retryable errors, caused by invalid data or usage rather than cluster failures."""


class UsageError(ValueError):
    """Raised when a job is called with invalid arguments or asked to perform a disallowed operation."""


class VersionNotFoundError(UsageError, LookupError):
    """Raised when a versioned table or the requested version does not exist."""


class DataError(Exception):
    """Base class for errors caused by invalid data. The CLI prints a short message and exits with code 1."""


class SchemaMismatchError(DataError):
    """Raised when columns or types do not match a table's declared schema."""


class PartitionMismatchError(DataError):
    """A write meant for one partition holds rows of another."""


class CheckFailedError(DataError):
    """Raised when rows violate a data test or an expectation with the ``fail`` action."""
