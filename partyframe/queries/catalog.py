"""Registry of the built-in queries, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from partyframe.queries import (
    evaluation,
    intersection,
    modelling,
    monitoring,
    party_files,
    preparation,
    statistics,
    streams,
    workflows,
)

_MODULES = (
    party_files,
    intersection,
    preparation,
    statistics,
    evaluation,
    modelling,
    workflows,
    monitoring,
    streams,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: member
    for module in _MODULES
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and list(inspect.signature(member).parameters) == ["spark", "data_dir"]
}
