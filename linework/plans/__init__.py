"""Named jobs: each reads a folder of landing tables and runs one pipeline.

Every job is a function of ``(spark, tables_dir)`` returning a DataFrame.
Jobs that produce files also take an output folder; when none is given they
write below the session's shared checkpoint folder.
"""
