"""Preparing text, pages and embeddings for model training, as Spark jobs over whole tables.

The functions that run inside tasks travel to the executors by value, so a
cluster needs no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
