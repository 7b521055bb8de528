"""Text corpus preprocessing for language model training.

Operators read the `doc_id` and `text` columns of a DataFrame. Unless documented otherwise:

- every row is a document, including duplicate rows and rows with a null id;
- null text is treated as empty, and text is never truncated;
- empty input yields an empty result with the usual schema;
- extra columns never affect processing, regardless of their names. Reports omit them, and
  functions that filter or transform documents pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
