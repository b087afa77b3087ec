"""Operators that turn a raw text corpus into training data for language models.

A corpus is a DataFrame with an integer `doc_id` and a string `text`. Operators that annotate
documents overwrite columns that share a name with their outputs and preserve all others.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value, so executors need only numpy, pyarrow and tokenizers installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
