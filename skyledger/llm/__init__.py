"""Text preprocessing operators for LLM training. No other subpackage depends on them."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
