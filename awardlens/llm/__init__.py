"""Preparation of text corpora for language-model training, as Spark jobs over a table of documents.

Each module holds one operator (a DataFrame-in, DataFrame-out function with its own parameters) and a
``run_*`` entry point that applies it to the stored tables of a folder. Nothing else in the library
imports this subpackage.
"""

import sys

from pyspark import cloudpickle

# Functions of this subpackage run inside Python workers; they are shipped by value, so executors need
# only the third-party packages, not this one.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
