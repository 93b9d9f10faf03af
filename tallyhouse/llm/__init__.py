"""Operators that prepare a text corpus for training language models.

Cleaning: ``extraction``, ``url_filter``, ``quality``, ``simhash``, ``pii`` and ``secret_scan``.
Tokenization: ``bpe``, ``packing`` and ``token_files``. Search: ``prefix_forest``.

Operators that add columns overwrite input columns of the same name and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
