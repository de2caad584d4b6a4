"""Vector collections and similarity search on Apache Spark."""

import sys

from pyspark import cloudpickle

from vicinage.catalog import Catalog, CollectionSpec
from vicinage.collection import Collection, SavedCollection
from vicinage.functions.attributes import attr, numeric_attr
from vicinage.session import get_session
from vicinage.sources.namespace import Namespace

__all__ = [
    "Catalog",
    "Collection",
    "CollectionSpec",
    "Namespace",
    "SavedCollection",
    "attr",
    "get_session",
    "numeric_attr",
]

# Pickle the few functions that run in tasks by value, so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
