"""Exceptions raised by starforge jobs."""


class StarforgeError(Exception):
    """Base class of the errors raised by this library."""


class MissingColumnsError(StarforgeError):
    """An input is missing columns required by its declared schema."""


class UnclosedQuoteError(StarforgeError):
    """A CSV file ends inside a quoted field, so it is truncated or has an unbalanced quote."""


class ModelError(StarforgeError):
    """A model could not be fitted with the requested parameters."""


class MissingTablesError(StarforgeError):
    """Upstream tables are missing or only partially written."""


class ConflictingWriteError(StarforgeError):
    """A write conflicts with output already committed by another run."""


class AmbiguousKeysError(StarforgeError):
    """A dimension has duplicate natural keys, and the caller requires unique codes."""


class RowCountError(StarforgeError):
    """A loaded table's row count does not match the number of rows written to it."""
