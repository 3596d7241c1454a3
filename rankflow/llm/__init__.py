"""Operators for preparing text for language-model training, on Spark.

Each module holds one operator with its own general interface; ``jobs`` has
the ready-made functions of ``(spark, input_dir)`` that run them on stored
tables.
"""
