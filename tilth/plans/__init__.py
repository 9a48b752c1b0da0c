"""Predefined jobs over the farm datasets; each takes `(spark, data_dir)` and returns its result.

A plan binds the library's operators, analyses and streaming jobs to datasets
and parameters. Output is written to a new workspace under the session's
`spark.checkpoint.dir`. Streaming plans also accept an explicit `workspace`;
rerunning with the same workspace resumes from the last checkpoint.

Where a module's results can be expressed in SQL, `<module>_sql.py` provides DuckDB
reference queries, which are not designed to scale. The tests compare the two.
"""
