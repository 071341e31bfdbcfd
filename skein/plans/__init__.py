"""End-to-end jobs over a folder of Parquet tables.

Each job is a function ``job(spark, tables_dir)`` returning a DataFrame; jobs that save
results write under a fresh folder in the session's shared checkpoint folder.
"""
