"""Operators that prepare large text corpora for language-model training.

Each module holds one operator with a general ``DataFrame -> DataFrame`` interface, and one
function of ``(spark, tables_dir)`` that applies it to a whole landed table.
"""
