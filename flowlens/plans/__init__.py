"""Jobs over a folder of stored tables.

Each job takes a SparkSession and the folder holding ``<table>.parquet``
tables, reads what it needs, and returns a DataFrame.  Jobs that must persist
something (the cleaned table, the stream store, a model, result tables) write
it under the session's shared folder (``spark.checkpoint.dir``).  Where a job's
result can be stated in SQL, a ``*_SQL`` constant beside it gives DuckDB SQL
over views named after the tables, used as an independent check.
"""
