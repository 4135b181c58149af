"""Whole jobs over a folder of tables, one function per job.

Each job takes ``(spark, tables_dir)``, reads the tables it needs from
``tables_dir/<name>.parquet`` and returns its result as a DataFrame.
"""
