"""Spark jobs for e-commerce product recommendations.

* ``functions``: scalar SQL expressions.
* ``operators``: DataFrame transformations.
* ``sources``: readers and writers for files, tables and topics.
* ``plans``: batch jobs, which combine operators and publish tables.
* ``streaming``: Structured Streaming jobs.
* ``queries``: entry points that run each job and operator on a directory of input tables.
"""

import sys

from pyspark import cloudpickle

# Pickle the few executor-side functions by value, so executors need NumPy and PyArrow installed
# but not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
