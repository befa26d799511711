"""Exceptions raised explicitly by jobs, as opposed to errors raised by Spark."""


class LakeError(Exception):
    """Base class for job errors. The CLI prints these without a traceback."""


class InvalidDayError(LakeError, ValueError):
    """A day argument is not a valid ``YYYY-MM-DD`` date."""


class MissingInputError(LakeError):
    """A table, folder or raw day that a job needs does not exist or is unfinished."""


class UnsafePathError(LakeError):
    """Writing to a path would overwrite data other than the job's own output."""


class MalformedDataError(LakeError):
    """A job skipped one or more days because they contain malformed lines or values."""


class HealthCheckError(LakeError):
    """A day that is expected to have fact rows has none."""


class IngestionError(LakeError):
    """Some ingestion requests failed; all the others succeeded."""
