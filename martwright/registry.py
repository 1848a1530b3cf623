"""Registry of entry points by name: the public functions of each package's `queries` module."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from martwright.plans.airline import queries as airline
from martwright.plans.marketing import queries as marketing
from martwright.plans.personnel import queries as personnel
from martwright.plans.quality import queries as quality
from martwright.plans.rentals import queries as rentals
from martwright.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in (airline, rentals, marketing, personnel, quality, streaming)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
