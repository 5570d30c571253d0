"""Preparation of text corpora for language-model training, as Spark jobs.

Each module holds one operator with its own general interface and a thin
``<name>_job(spark, data_dir)`` that applies it to a whole stored table.
"""
