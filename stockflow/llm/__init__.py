"""Text preprocessing for language model training: extract, filter, deduplicate, redact, mix and pack.

The operators take *documents* (``doc_id`` bigint, ``text`` string and, for mixing, ``source``),
*pages* (``page_id`` bigint, ``url``, ``html``) or *embeddings* (``vec_id``, ``embedding``). Any other
column is ignored, whatever its name. Operators that return documents pass extra columns through
unchanged. Empty input produces an empty result with the usual schema.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
