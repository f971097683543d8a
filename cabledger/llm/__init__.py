"""Text corpus preparation for LLM training: identification, deduplication, scanning, mixing and tokenization.

Operators take a DataFrame with ``doc_id`` and ``text``. Unless documented otherwise, they handle edge cases as follows:

- Null text is treated as an empty string, and text is never truncated.
- IDs may be null or duplicated. Every input row gets its own result, and rows with the same ID and text get
  identical results. When one document is selected from a group, null IDs sort last and a text hash breaks ties.
- Extra columns are ignored regardless of name, and operators that filter rows pass them through unchanged.
- Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so executors need only the third-party libraries installed, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
