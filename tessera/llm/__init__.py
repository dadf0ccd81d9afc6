"""Operators for preparing training corpora: extraction, filtering, deduplication and packing.

The Python functions of this package travel to the executors with each job, so the
executors need the third-party libraries but no installed copy of the package.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
