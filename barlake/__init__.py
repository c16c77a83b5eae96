"""A Spark data lake for market price bars: ingest, clean, aggregate, publish and analyse."""

import sys

from pyspark import cloudpickle

from barlake.plans.refresh import STAGES, RefreshReport, refresh
from barlake.sources.lake import Lake
from barlake.sources.partitioning import Layout
from barlake.sources.providers import ClientProvider, Provider, RecordedProvider

__all__ = [
    "STAGES",
    "ClientProvider",
    "Lake",
    "Layout",
    "Provider",
    "RecordedProvider",
    "RefreshReport",
    "refresh",
]

# Pickle the few functions that run in Python workers by value, so this package does not need
# to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
