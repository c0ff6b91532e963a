"""Turn PDFs and JSON logs into clean, validated, refreshable Spark tables."""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
