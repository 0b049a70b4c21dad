"""Named jobs over a folder of input tables.

Each job takes ``(spark, root)``, where ``root`` holds the shop's tables as
``<table>.parquet``, and returns a DataFrame. Jobs that store a table write it
under the session's shared folder (``spark.checkpoint.dir``) and return what
they stored.
"""
