"""Corpus preparation for language-model training, run as Spark jobs.

Each module holds one operation over a table of documents or embeddings;
``queries`` applies them to a folder of tables.

Functions of this package travel to executors by value, so a session can run
them without shipping the package first.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
