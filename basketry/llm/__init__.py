"""Text corpus preprocessing for language models: extract, filter, deduplicate, score and pack.

Unless documented otherwise, each operator takes a DataFrame with ``doc_id`` and ``text`` columns
and handles edge cases as follows:

- Null text is treated as an empty string, and long text is never truncated.
- Rows with a null id are dropped, since no result could reference them.
- Per-document operators return one row per input row, including duplicates.
  Cross-document operators deduplicate rows by id (``deduplicate_by_key``).
- Extra columns are ignored, regardless of name. Filters pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Serialize this package's code with each task so executors do not need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
