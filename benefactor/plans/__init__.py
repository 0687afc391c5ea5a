"""End-to-end jobs: each query is a function ``(spark, data_dir) -> DataFrame``.

``data_dir`` is a folder holding one ``<table>.parquet`` per export table.
"""
