"""Batch jobs. Each takes a SparkSession and a path, and returns its main result as a DataFrame.

Scoring and explanation jobs load the model from ``bundle_dir``, falling back to the model tables in
the data directory. Jobs with side outputs, such as rejected rows, write them as tables to
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.

Each module has a companion ``<module>_sql`` with equivalent DuckDB SQL used by the tests.
"""
