"""Custom exceptions raised by the jobs."""

from pyspark.sql import DataFrame


class PanelError(Exception):
    """Base exception for invalid input or configuration that prevents a job from continuing."""


class MissingColumnsError(PanelError):
    """Raised when an input is missing required columns."""


class TooFewPointsError(PanelError):
    """Raised when there are fewer distinct points than clusters."""


class IncompleteProfilesError(PanelError):
    """Raised in strict mode when regions have no values for a measure. ``report`` lists all affected regions."""

    def __init__(self, region_count: int, report: DataFrame):
        super().__init__(f"{region_count} region(s) have no value at all for a measure")
        self.report = report


class StaleReleaseError(PanelError):
    """A release folder holds outputs that were made from other input or under other options."""


class StageError(PanelError):
    """Raised when a release stage fails. The original exception is available as ``__cause__``."""

    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage '{stage}' failed: {cause}")
        self.stage = stage
