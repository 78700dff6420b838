"""Named queries over a directory of input tables.

Each query takes ``(spark, data_dir)``, passes the tables from :mod:`curbline.sources.tables` to the library's
jobs with default settings, and returns a DataFrame. Any files that a job writes go to
scratch directories; to keep them, call the job directly or use the CLI.
"""
