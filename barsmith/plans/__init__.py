"""Predefined queries that take a session and a directory of input tables and return a DataFrame.

Each query applies operators and jobs to a ``Dataset``. Jobs run in an isolated ``Workspace``, so
they modify neither the input nor any live table. Where a result can be expressed in DuckDB SQL, the
adjacent ``*_sql`` module provides a reference query, and the tests compare the two.
"""
