"""Operators for preparing text corpora for language-model training.

Each module holds one operator as a ``DataFrame -> DataFrame`` function with
its own general interface, and a ``*_job(spark, tables_dir)`` function that
applies it to the whole ``documents`` table of a folder.
"""
