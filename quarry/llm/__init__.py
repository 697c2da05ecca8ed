"""Preparation of training corpora: filtering, extraction, deduplication, mixing, output.

Code of this package that runs in Spark's Python workers travels with the job, so workers
need no copy of it installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
