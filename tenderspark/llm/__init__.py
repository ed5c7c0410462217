"""Operators that prepare a text corpus for training language models.

All operators take a DataFrame of documents with an integer ``doc_id`` and a ``text`` column, and follow these rules:

- Null text is treated as empty, and text is never truncated.
- Other columns are ignored regardless of name. Functions that filter or rewrite documents pass them through unchanged.
- A "per document" result has one row per input row, including duplicate rows and rows with null or duplicate ids.
- Empty input produces an empty result with the usual schema.

Task code is pickled by value, so this package does not need to be installed on the executors.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
