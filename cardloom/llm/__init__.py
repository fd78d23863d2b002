"""Operators that turn a raw text corpus into training data for language models.

All operators take a DataFrame with an integer `doc_id` and a `text` column, and share these rules:

- Null text is treated as an empty string. Texts are always processed in full.
- Other columns are ignored, regardless of name. Operators that return full rows pass them through,
  overwriting only those that share a name with an output column.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task functions by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
