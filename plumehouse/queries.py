"""Registry of all named queries. Each is a function of (spark, data_dir) that returns a DataFrame."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from plumehouse.plans.dashboards import queries as dashboards
from plumehouse.plans.exposure import queries as exposure
from plumehouse.plans.ingest import queries as ingest
from plumehouse.plans.models import queries as models
from plumehouse.plans.monitors import queries as monitors
from plumehouse.plans.network import queries as network
from plumehouse.plans.quality import queries as quality
from plumehouse.plans.revisions import queries as revisions
from plumehouse.plans.sketches import queries as sketches
from plumehouse.plans.trends import queries as trends
from plumehouse.plans.warehouse import queries as warehouse
from plumehouse.plans.weather import queries as weather
from plumehouse.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    ingest,
    warehouse,
    revisions,
    quality,
    dashboards,
    monitors,
    exposure,
    weather,
    network,
    trends,
    sketches,
    models,
    streaming,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _QUERY_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and function.__module__ == module.__name__
    and not name.startswith("_")
}
