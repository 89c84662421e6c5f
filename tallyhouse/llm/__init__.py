"""Prepare text corpora for language model training: filtering, deduplicating, sanitising, tokenising and packing.

Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Serialise this package's code with each task, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
