"""Text corpus preparation for language-model training: cleaning, deduplication, mixing and tokenization."""

import sys

from pyspark import cloudpickle

# Pickle this subpackage by value so its code ships with each job and executors need only its third-party dependencies.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
