"""Registry of all ``(spark, data_dir)`` query functions, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from millrace.plans.blogs import queries as blogs
from millrace.plans.candy import queries as candy
from millrace.plans.feeds import queries as feeds
from millrace.plans.fire import queries as fire
from millrace.plans.flights import queries as flights
from millrace.plans.loans import queries as loans
from millrace.plans.routes import queries as routes
from millrace.plans.temperatures import queries as temperatures

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in (blogs, candy, feeds, fire, flights, loans, routes, temperatures)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
