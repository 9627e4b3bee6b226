"""Prepare text corpora for language-model training: filtering, deduplication, redaction, mixing and packing.

Nothing else in the library depends on this package. Executors need NumPy, PyArrow and, for token counting,
`tokenizers`. They do not need this package installed, because its functions are pickled by value with each task.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
