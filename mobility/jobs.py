"""Job registry: the job modules' public functions that return a DataFrame, keyed by name."""

import inspect
from collections.abc import Callable
from types import ModuleType

from pyspark.sql import DataFrame

from mobility.plans import (
    audits,
    database,
    demand,
    estimates,
    examples,
    fares,
    learning,
    rebuild,
    reports,
    trip_store,
    trip_weather,
    weather,
)
from mobility.streaming import requests as request_streams
from mobility.streaming import trips as trip_streams
from mobility.streaming import weather as weather_streams


def _discover_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and inspect.signature(function).return_annotation is DataFrame
    }


JOBS = _discover_jobs(
    reports,
    trip_store,
    database,
    audits,
    weather,
    trip_weather,
    rebuild,
    demand,
    fares,
    estimates,
    learning,
    trip_streams,
    request_streams,
    weather_streams,
)

EXAMPLES = _discover_jobs(examples)
