"""Preparation of training data: tokens, packing, sharding, search, filters and near duplicates.

Each operator takes and returns DataFrames, works on whole texts and passes
over the data in Spark tasks.  Task functions of this package are shipped by
value, so executors need not have the package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
