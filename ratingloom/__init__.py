"""Rating analytics and rating prediction on Apache Spark."""

import sys

from pyspark import cloudpickle

# Pickle the NumPy helpers by value so this package need not be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
