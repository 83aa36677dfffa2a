"""Preparing text corpora for language-model training: one operator per module."""

import sys

from pyspark import cloudpickle

# Functions of this package travel to the executors with the job that uses
# them, so the package only has to be installed where the job is started.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
