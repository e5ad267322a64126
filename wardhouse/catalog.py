"""All named queries: functions of a session and a folder of source tables."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wardhouse.analytics import queries as analytics
from wardhouse.intake import queries as intake
from wardhouse.models import queries as models
from wardhouse.monitoring import queries as monitoring
from wardhouse.plans import queries as jobs
from wardhouse.quality import queries as quality
from wardhouse.streaming import queries as streaming
from wardhouse.warehouse import queries as warehouse

Query = Callable[[SparkSession, str], DataFrame]

QUERIES: dict[str, Query] = {
    name: function
    for module in (
        jobs,
        intake,
        warehouse,
        quality,
        monitoring,
        analytics,
        models,
        streaming,
    )
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
