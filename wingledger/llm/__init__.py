"""Text corpus preprocessing for language model training: extraction, filtering, deduplication and tokenization.

Nothing else in the library depends on this subpackage. See ``README.md`` in this directory for the operators.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
