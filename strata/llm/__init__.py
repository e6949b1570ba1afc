"""Operators that turn a raw text corpus into training data.

Every operator takes and returns DataFrames.  Jobs that store tables or files
write below the folder named by ``spark.checkpoint.dir``, which all executors
must share.  ``queries`` holds a runnable job per operator.
"""
