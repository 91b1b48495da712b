"""Operators that turn a document corpus into training data for language models.

Each operator is a ``DataFrame -> DataFrame`` function over a table with an id and a
text column: near-duplicate groups, repeated passages, n-gram scores, language,
toxicity, quality, tokeniser statistics, fingerprints, mixing and packing.
``railpulse.llm.queries`` applies them to stored tables.
"""

import sys

from pyspark import cloudpickle

# The functions here run in Python workers; ship them by value so that executors need
# not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
