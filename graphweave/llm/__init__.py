"""Operators that prepare text corpora for training language models.

Each module holds one operator with a general interface and the query that
applies it to the delivered tables.  Functions that run inside Python tasks
are shipped with the job, so executors need no installed copy of this package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
