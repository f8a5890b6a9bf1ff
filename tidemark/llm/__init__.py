"""Preparation of text for training language models: filtering, deduplication, encoding.

Nothing else in the library imports this subpackage. Functions that run inside tasks are
shipped with the job, so workers need only PySpark and the packages a module imports.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
