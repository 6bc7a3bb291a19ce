"""Exceptions for expected job failures."""

from __future__ import annotations

from collections.abc import Mapping


class JobError(RuntimeError):
    """Base class for problems with the inputs or the output location. Fix the cause and rerun the job."""


class MissingColumnsError(JobError):
    """An input table is missing columns from its declared schema."""


class MissingPriceError(JobError):
    """The price history has no row for a year that must be published."""


class RunInProgressError(JobError):
    """Another run is writing to the same output location."""


class TableNotWrittenError(JobError):
    """The table does not exist, or its initial write never completed."""


class TableNameConflictError(JobError):
    """The catalog already contains a different table with the same name."""


class ColumnMismatchError(JobError):
    """The target database table's columns do not match those of the data that would overwrite it."""


class IncompleteExportError(JobError):
    """The row count in the database does not match the number of rows exported."""


class WritesFailedError(JobError):
    """One or more independent writes failed; ``failures`` maps each failed write's name to its exception."""

    def __init__(self, failures: Mapping[str, BaseException]):
        super().__init__(f"Could not write {', '.join(failures)}")
        self.failures = dict(failures)
