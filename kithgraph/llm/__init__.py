"""Text preprocessing for LLM training: filtering, deduplication, formatting and tokenization.

Operators take and return DataFrames. Added columns overwrite input columns of the same name, and
all other columns pass through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
