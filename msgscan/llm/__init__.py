"""Corpus preparation for LLM training: filtering, deduplication, mixing and output formats.

Each operator takes DataFrames and column names and reads only those columns, so extra columns can't collide with
its internal ones. `queries` applies the operators to a directory of tables. The rest of msgscan doesn't depend on
this subpackage.
"""
