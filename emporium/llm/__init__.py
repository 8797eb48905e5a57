"""Preparation of text corpora for training language models, as Spark jobs.

Each module holds one operator on DataFrames; ``corpus_queries`` applies them to
a folder of Parquet tables.  Nothing outside this subpackage imports it.
"""

import sys

from pyspark import cloudpickle

# Functions that run in Python workers travel with the job, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
