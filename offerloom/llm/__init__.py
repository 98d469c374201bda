"""Operators that turn raw pages and documents into training data for language models.

Nothing else in the library imports this package. Its operators follow these conventions:

- Null text is treated as an empty string, and text is never truncated.
- An operator that adds columns preserves all others, regardless of name. An input column with
  the same name as an added column is overwritten.
- Results depend only on the input rows, not on their order or partitioning.
- Intermediate tables are written to ``spark.checkpoint.dir``, so losing an executor only reruns its tasks.
"""

import sys

from pyspark import cloudpickle

from offerloom.operators import markup

# Pickle task code by value, so this package does not have to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(markup)
