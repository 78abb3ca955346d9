"""Job registry: every public function in the job modules, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from snapsight.plans import (
    baseline,
    features,
    forests,
    formations,
    incremental,
    ingest,
    model_inputs,
    quality,
    statistics,
)

Job = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    ingest,
    features,
    formations,
    model_inputs,
    forests,
    baseline,
    statistics,
    quality,
    incremental,
)

JOBS: dict[str, Job] = {
    name: function
    for module in _MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and name[0] != "_"
}
