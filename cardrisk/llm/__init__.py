"""Operators for preparing language-model training text with Spark.

Each module holds one operator on DataFrames; ``queries`` holds an entry
point per operator that takes ``(spark, data_dir)``.
"""
