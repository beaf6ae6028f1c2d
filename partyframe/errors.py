"""Exception types that callers may want to handle separately."""


class EmptyInputError(ValueError):
    """Raised when there is no usable data to train on or average."""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the input or has an incompatible type."""


class TableNotFoundError(LookupError):
    """Raised when no table exists with the given name or location."""


class TooLargeError(ValueError):
    """Raised when data that must fit in a single process exceeds its size limit."""
