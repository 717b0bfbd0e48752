"""Operators that prepare text for training language models.

Each module holds one operator with its own general interface, and a report
function of ``(spark, tables_dir)`` that applies it to a whole table.

Functions that run inside tasks are shipped with the job by value, so executors
need not have this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
