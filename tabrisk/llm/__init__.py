"""Text corpus preparation for language model training. Nothing else in ``tabrisk`` depends on this package."""

import sys

from pyspark import cloudpickle

# Serialise the NumPy kernels by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
