"""Find land and dwellings whose registered owner has died, with Apache Spark."""

import sys

from pyspark import cloudpickle

from escheat.rules import SNAPSHOT, Rules
from escheat.session import build_session
from escheat.sources.catalog import Sources

# Pickle the helpers that run inside tasks by value, so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = ["SNAPSHOT", "Rules", "Sources", "build_session"]
