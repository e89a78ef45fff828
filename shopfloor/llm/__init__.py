"""Operators for preparing language-model training data on Spark.

Each module holds one operator that works on DataFrames, and beside it the job
``(spark, data_dir)`` that applies it to a whole table. Functions that run inside
tasks are sent to the executors with the job itself, so executors need the
numerical packages but no copy of this library.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
