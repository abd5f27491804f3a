"""Job registry. A job is a public function in a job module that takes ``(spark, data_dir)``."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from casecast.plans import (
    comparisons,
    encodings,
    exports,
    holdouts,
    panels,
    prediction_logs,
    preparation,
    profiles,
    series,
    steps,
    stored_runs,
    training,
    updates,
)
from casecast.streaming import ingestion, learning, monitoring

JOB_MODULES = (
    exports,
    panels,
    preparation,
    encodings,
    holdouts,
    series,
    updates,
    profiles,
    training,
    comparisons,
    stored_runs,
    prediction_logs,
    ingestion,
    monitoring,
    learning,
    steps,
)


def get_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return all jobs, keyed by function name."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }
