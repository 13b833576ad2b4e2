"""Text preprocessing for language-model training: filtering, deduplication, redaction, mixing and tokenisation.

Every operator takes a DataFrame with ``doc_id`` (bigint) and ``text`` columns. Nothing else in the library
depends on this package.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value, so executors need the dependencies installed but not this library.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
