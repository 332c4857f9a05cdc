"""Jobs and reports exposed as functions of ``(spark, data_dir)`` that run on a directory of input tables.

Jobs write to their own scratch lake and return the written data. Reports are computed directly from
the inputs. ``sql/`` contains equivalent DuckDB queries used to validate the results independently.
"""
