"""Registry of queries by name. Each takes a session and a data folder and returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from waybill.analytics import queries as reports
from waybill.models import queries as models
from waybill.plans import queries as batch_jobs
from waybill.steps import queries as steps
from waybill.streaming import queries as streaming_jobs

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (batch_jobs, streaming_jobs, reports, models, steps)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
