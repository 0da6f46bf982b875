"""Exceptions raised when a job fails."""

from pyspark.sql import DataFrame


class JobFailedError(RuntimeError):
    """Raised when a job's check or step fails. ``report`` holds the details, if one was produced before the failure."""

    def __init__(self, message: str, report: DataFrame | None = None):
        super().__init__(message)
        self.report = report


class ModelMissingError(JobFailedError):
    """Raised when a saved model is requested before one has been trained."""
