"""Operators that turn a raw text corpus into training data for language models.

Every operator takes and returns DataFrames. Added columns overwrite input columns with the same
name, and all other columns pass through unchanged. Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle the Python helpers by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
