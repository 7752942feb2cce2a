"""Preparation of text corpora for language-model training.

The functions that run in Python workers are sent along with each job, so
executors need this package's dependencies but not the package itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
