"""Operators that prepare a text corpus for training language models. See README.md in this folder."""

import sys

from pyspark import cloudpickle

# Pickle this package's UDFs by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
