"""Named jobs that run the library's components on a directory of landed tables.

Each job is called as ``job(spark, data_dir)`` and returns a DataFrame. Jobs that write also accept
``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``, and return the
data read back from storage. If a job can be expressed in SQL, ``sql/<job>.sql`` holds the
equivalent DuckDB query, which the tests use to verify its result.
"""
