"""logfold: keyed event-log analytics on Apache Spark.

Operators are plain ``DataFrame -> DataFrame`` functions that compose with
``DataFrame.transform``. They read message-log dumps (or live streams) of
records ``(topic, partition, offset, ts, key, value)`` and compute word
counts, latest-value tables, retracting counts and exact account balances,
in batch and under Structured Streaming.
"""

__version__ = "0.1.0"

import sys as _sys

from pyspark import cloudpickle as _cloudpickle

# Python tasks (pandas UDFs, streaming state functions) carry this package's
# code with them, so executors need not have it installed.
_cloudpickle.register_pickle_by_value(_sys.modules[__name__])
