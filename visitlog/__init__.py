"""Spark-native analytics for building visitor logs.

Reads release files of comma-separated visit records (plain, zipped, or
stored as a ``log_lines`` table), applies the log's positional field rules,
and computes rankings, monthly distributions, profiles, sketches and
streaming aggregates as Spark DataFrame plans.
"""
