"""The jobs, grouped by subject: players, actors, web traffic, activity tables, basketball,
data checks, match telemetry, experiments, table layout and streams. Each job takes
``(spark, data_dir)`` and returns a DataFrame; reference SQL for DuckDB sits beside it."""
