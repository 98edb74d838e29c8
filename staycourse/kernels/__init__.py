"""NumPy helpers that tasks apply to one Arrow batch of rows at a time.

These modules are serialised along with the task, so executors need NumPy and PyArrow but no copy
of this package. For that to hold they import nothing from the rest of it.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
