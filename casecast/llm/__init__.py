"""Text corpus preparation for language model training: filtering, deduplication and mixing.

Operators take a DataFrame with ``doc_id`` and ``text`` columns. Unless documented otherwise:

- null text is treated as empty, and a null ``doc_id`` is preserved like any other id;
- each input row produces one output row, even with duplicate rows or ids;
- empty input produces an empty result with the usual schema;
- extra columns are ignored regardless of name, and filters pass them through unchanged.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
