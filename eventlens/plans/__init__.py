"""Ready jobs over the workload's tables; each job is ``job(spark, root, ...)``.

``catalog`` lists them by name and ``oracles`` holds DuckDB SQL stating their results.
"""
