"""Text corpus preprocessing for language model training.

* Filtering and deduplication: ``quality``, ``toxicity``, ``jaccard_join``, ``substring_dedup``.
* Dataset assembly: ``mixing``, ``packing``, ``sharding``, ``chat``.
* Analysis: ``token_counts``, ``neighbors``.

Document operators take a DataFrame with ``doc_id`` and ``text`` columns. They read no other columns
unless documented, and use their own internal column names, so extra columns cause no conflicts.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
