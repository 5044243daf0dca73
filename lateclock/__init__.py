"""Load basketball play-by-play logs with Spark and analyze the last seconds of each quarter."""

import sys

from pyspark import cloudpickle

# Pickle executor-side functions by value so the package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
