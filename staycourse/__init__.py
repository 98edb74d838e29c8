"""Predict and explain student outcomes with Apache Spark.

Jobs are defined in ``plans`` and ``streaming``. They are composed of the DataFrame transformations
in ``operators``, which can also be used standalone, and read and write data through ``sources``.
"""

__version__ = "0.1.0"
