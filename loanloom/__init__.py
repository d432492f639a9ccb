"""Credit-risk analytics on Spark: features, default models, scoring and cohort reports."""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Serialise the few NumPy kernels with their tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
