"""Registry of all named queries, used by the CLI and tests."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from wattloom.plans.cleaning import queries as cleaning
from wattloom.plans.dashboard import queries as dashboard
from wattloom.plans.files import queries as files
from wattloom.plans.live import queries as live
from wattloom.plans.outlook import queries as outlook
from wattloom.plans.pricing import queries as pricing
from wattloom.plans.quality import queries as quality
from wattloom.plans.stages import queries as stages
from wattloom.plans.upkeep import queries as upkeep

_TOPICS = (quality, cleaning, stages, dashboard, pricing, outlook, files, upkeep, live)

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for topic in _TOPICS
    for name, function in inspect.getmembers(topic, inspect.isfunction)
    if function.__module__ == topic.__name__ and not name.startswith("_")
}
