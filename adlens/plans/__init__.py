"""Jobs: each function reads the landed tables of a folder and returns a result.

Every job takes ``(spark, tables_dir)``, where ``tables_dir`` holds
``impression_log.parquet``, ``click_log.parquet`` and ``feed_files.parquet``.
"""
