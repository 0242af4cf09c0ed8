"""Predefined queries over the marketplace data.

Every query takes a SparkSession and a `data_dir`, and returns a DataFrame. `data_dir` contains the
`raw_<source>.parquet` and `landed_files.parquet` tables; queries on raw tables also accept a loaded
warehouse. Queries that write output also take a `warehouse_dir`. If omitted, they write to a
temporary directory under `spark.checkpoint.dir` that lasts until the Spark application ends.
"""
