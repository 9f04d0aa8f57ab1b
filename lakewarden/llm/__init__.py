"""Text corpus preparation for language-model training: filtering, scanning, mixing and sharding.

Every operator takes a DataFrame and returns its rows with additional columns. Output columns
overwrite existing columns of the same name; all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
