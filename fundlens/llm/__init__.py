"""Operators that prepare text collections for language-model training.

Every operator takes and returns DataFrames.  ``jobs`` applies each one to the
``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Python functions travel to the executors with their job, so a cluster needs
# no installed copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
