"""Text corpus preprocessing for language model training: filtering, scanning, deduplication and tokenisation.

Document operators read the ``doc_id`` and ``text`` columns and ignore all others, regardless of their names.
"""

import sys

from pyspark import cloudpickle

# Pickle task code by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
