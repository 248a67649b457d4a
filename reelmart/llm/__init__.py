"""Operators that turn a raw text corpus into training data for language models.

Nothing else in ``reelmart`` depends on this subpackage. All operators follow these conventions:

* Documents are rows with ``doc_id`` and ``text``. Null text is treated as an empty string.
* An operator reads only the columns it references, so other columns cannot collide with its own.
  Functions that filter or rewrite documents return exactly their input columns.
* A null ``doc_id`` is treated as a regular id, and duplicate rows each produce a result.
* Empty input produces empty output.
* Results are independent of row order and partitioning, and lineage is truncated only by writing
  tables to the shared directory, so lost tasks can be retried safely.
"""

import sys

from pyspark import cloudpickle

# Serialize task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
