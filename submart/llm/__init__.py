"""Text corpus preparation for LLM training: extraction, filtering, deduplication, tokenization and sharding.

This package is separate from the warehouse: it reuses generic operators, and no other package imports it.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
