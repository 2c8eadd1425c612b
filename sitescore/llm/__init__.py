"""Operators that prepare text corpora for language-model training.

Each module holds one operator with its own general interface and a query
over the tables of a data folder. Nothing else in the library imports this
package. The functions that run in Python workers are sent there with the job,
so executors need the installed libraries but not this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
