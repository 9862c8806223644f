"""Exceptions that callers can catch and handle."""


class EdgewiseError(ValueError):
    """Base class for all edgewise exceptions."""


class MissingColumnError(EdgewiseError):
    """A phenotype table is missing a required column."""


class SizeLimitExceededError(EdgewiseError):
    """A bounded collection, such as a model's list of terms, exceeds its size limit."""


class StudyFailedError(EdgewiseError):
    """The requested study cannot be run on the given data."""


class NotConvergedError(EdgewiseError):
    """An iterative algorithm that requires an exact result failed to converge."""


class IncompleteOutputError(EdgewiseError):
    """A job did not finish writing, so its partial output must not be read."""
