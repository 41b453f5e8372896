"""Operators that turn a raw text corpus into training data for language models.

Unless documented otherwise, an operator takes a `docs` DataFrame with an integer `doc_id` column and a
`text` column, and follows this contract:

* Texts are processed in full. Null text is treated as an empty string.
* There is one output row per input row, including duplicate rows and rows with null ids.
* Other columns are ignored, regardless of their names. Filters pass them through unchanged.
* Empty input produces empty output.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that this package does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
