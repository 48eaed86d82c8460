"""Operators that prepare text corpora for training language models.

Each module holds one operator on DataFrames and the query that applies it
to a whole table of a folder.  Nothing else in the library imports this
package.

The functions that run inside tasks are sent with their code, so executors
need the libraries that they use but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
