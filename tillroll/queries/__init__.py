"""Built-in queries. Each takes `(spark, folder)`, where `folder` contains the raw exports.

They run the operators, jobs and models with the dates in `tillroll.queries.calendar`. Queries that write tables
use a new directory under the session's `spark.checkpoint.dir`.

A query's `<QUERY>_SQL` constant is its DuckDB reference implementation, which uses decimal arithmetic and is not
optimized for scale. The tests compare the two. For estimates and predictions, the SQL computes the ground truth.
"""
