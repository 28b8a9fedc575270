"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them."""

import sys

from pyspark import cloudpickle

# Pickle task code by value, so the package only needs to be installed on the driver.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
