"""Text preprocessing for language-model training: scoring, filtering, deduplication, mixing and encoding.

Nothing else in Tillhouse imports this package. Its functions are pickled by value and shipped with each task, so
executors need numpy, pyarrow, zstandard and sentencepiece, but don't need Tillhouse installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
