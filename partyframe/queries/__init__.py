"""Built-in queries over a directory of tables. Each takes `(spark, data_dir)` and returns a DataFrame.

`dataset` describes the tables. A query that runs a job writes to a new directory under
`spark.checkpoint.dir` and returns that output. Each module has a companion `_sql` module with the
equivalent DuckDB SQL, and the tests compare the results of the two.
"""
