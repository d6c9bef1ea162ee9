"""Named queries over a data folder.

Each public function here takes ``(spark, data_dir)``, where ``data_dir`` holds
the stored tables (``complaints_raw.parquet``, ``service_requests_raw.parquet``,
``incidents.parquet``, ``population.parquet``, ``offense_names.parquet``), and
returns a lazy DataFrame.  Where a query's result can be stated in SQL, the SQL
sits beside it as a module constant, written for DuckDB over the same tables.
"""
