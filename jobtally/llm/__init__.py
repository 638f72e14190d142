"""Text preprocessing for LLM training: filtering, deduplication, search and tokenization.

The operators take and return DataFrames. A *document* is a row with an integer ``doc_id`` and a
``text``. Other columns pass through unchanged unless an output column has the same name.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
