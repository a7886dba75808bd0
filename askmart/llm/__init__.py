"""Text corpus preprocessing for language-model training.

All document operators follow the same contract. They preserve every input row, including duplicates
and rows without an id, and add their results as columns. An output column overwrites an input
column of the same name, and all other columns pass through regardless of name. Empty input produces
empty output. Nothing else in the library imports this package.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
