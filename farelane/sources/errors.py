"""Exceptions shared by all table storage backends."""


class MissingTableError(LookupError):
    """No table has been published under this name."""


class MissingBackupError(LookupError):
    """The table has no backup to restore."""


class TableExistsError(RuntimeError):
    """The table already exists."""


class IncompleteCommitError(RuntimeError):
    """A commit to the table is in progress or was interrupted while moving files."""
