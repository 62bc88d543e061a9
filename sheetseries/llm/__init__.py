"""Corpus operators for language-model training data: one module per operator.

Nothing else in the library imports this subpackage.  Every module has a general
operator on DataFrames and a ready-made job taking ``(spark, tables_folder)``.
"""
