"""Preparing text collections for language-model training.

Each module holds one operator on a table of documents (``doc_id``, ``text`` and, where
needed, ``source`` or ``lang``) and a function of ``(spark, data_dir)`` that applies it to
the whole ``documents`` table of a folder.
"""

import sys

from pyspark import cloudpickle

# Executors need not have this package installed: its functions travel with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
