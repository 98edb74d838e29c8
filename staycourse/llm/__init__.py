"""Prepare a text corpus for training language models.

Operators take a DataFrame of documents with ``doc_id`` (bigint) and ``text`` columns. Unless noted
otherwise, words are delimited by ASCII whitespace (space, tab, line feed, vertical tab, form feed
and carriage return), and a null text has no words. Additional columns may have any name: operators
that return documents pass them through, and the others ignore them.

Task code is pickled by value with the task, so executors do not need this package installed.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
