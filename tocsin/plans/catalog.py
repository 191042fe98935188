"""Registry of all plans, keyed by name."""

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tocsin.plans import features, labels, loading, models, reviews, streams, text

Plan = Callable[[SparkSession, str], DataFrame]

PLANS: dict[str, Plan] = {
    name: function
    for module in (loading, labels, text, features, models, reviews, streams)
    for name, function in getmembers(module, isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
