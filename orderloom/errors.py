"""Exceptions that abort a job before it publishes any output."""


class SchemaMismatchError(ValueError):
    """A declared column is missing from a source or has a different data type."""


class DataQualityError(RuntimeError):
    """Rows failed a data quality check that is required for publishing."""


class BrokenLinksError(RuntimeError):
    """A link audit found broken links."""
