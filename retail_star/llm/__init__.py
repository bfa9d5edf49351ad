"""Text preprocessing for language model training: filtering, deduplication, scanning, tokenization and packing."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so it ships with each task and does not have to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
