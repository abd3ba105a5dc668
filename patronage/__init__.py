"""Customer-value analytics for retail transactions on Apache Spark.

``sources`` reads and writes tables, ``operators`` contains DataFrame transformations, ``functions`` provides column
expressions, ``plans`` composes them into runnable jobs and ``streaming`` updates tables incrementally as files arrive.
"""

import sys

from pyspark import cloudpickle

__version__ = "0.1.0"

# Pickle the NumPy functions used in tasks by value, so this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
