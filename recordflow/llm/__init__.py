"""Operators that prepare a text corpus for training language models.

Documents are rows with an integer ``doc_id`` and a ``text`` column; null text is treated as empty.
Reporting operators ignore all other columns, while operators that filter or rewrite documents pass
them through, regardless of their names. Empty input produces empty output. Ids are expected to be
unique and non-null, and each operator documents how it handles duplicate or null ids.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
