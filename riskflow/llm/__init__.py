"""Operators for preparing language-model training data on Spark.

Each module holds one operator with its own general interface, and the job
that applies it to the stored tables below a folder.
"""
