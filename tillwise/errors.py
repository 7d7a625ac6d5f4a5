"""Exceptions that callers can catch and handle."""


class TillwiseError(Exception):
    """Base class of every error raised by this library."""


class ConfigurationError(TillwiseError):
    """The Spark session is missing a required setting."""


class MissingInputError(TillwiseError):
    """An input path does not exist or contains no files."""


class UnreadableInputError(TillwiseError):
    """An input exists but cannot be read."""


class MissingColumnsError(UnreadableInputError):
    """An input is missing required columns."""


class MissingResultError(MissingInputError):
    """A result table or model has not been saved yet, or was only partially written."""

    def __init__(self, result_name: str, path: str, stage: str):
        super().__init__(
            f"No finished {result_name} at {path}. Run the {stage} stage first."
        )
        self.stage = stage


class OutdatedResultError(TillwiseError):
    """A result table was computed from an earlier version of its input."""


class OccupiedFolderError(TillwiseError):
    """A table's folder already contains files that are not versions of that table."""


class StageError(TillwiseError):
    """A stage of the refresh pipeline failed."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"Stage {stage} failed: {cause}")
        self.stage = stage
