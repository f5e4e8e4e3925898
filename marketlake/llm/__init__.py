"""Preparation of text corpora for language-model training, on Spark.

Each module holds one operator from DataFrame to DataFrame; ``queries`` applies
them to the tables of a data folder with production settings.
"""

import sys

from pyspark import cloudpickle

# Python workers get the functions themselves, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
