"""Operators that turn a text corpus into training data for language models.

A *documents* DataFrame has the columns ``doc_id`` (an integer) and ``text``, and may have others.
In all operators, null text is treated as empty, a null ``doc_id`` is a valid id that sorts first,
empty input produces empty output, and extra columns never interfere, regardless of their names.

Intermediate tables are written to ``spark.checkpoint.dir``, so they survive executor loss.
"""

import sys

from pyspark import cloudpickle

# Pickle this package by value so that executors don't need it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
