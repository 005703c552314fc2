"""Named queries that apply operators, jobs and streams to the input tables.

A query is a function of ``(spark, data_dir)``, where ``data_dir`` contains the tables declared in ``schemas``.
Intermediate output is written to a scratch folder unless an additional argument specifies a path.

Each ``*_sql`` module is the DuckDB SQL reference implementation of its sibling module. The tests compare the two.
"""
