"""Jobs: read the service's tables from a folder, run operators, write results.

Every job here takes ``(spark, tables_dir)`` plus keyword parameters and
returns a DataFrame. Jobs that write create a fresh run folder under the
cluster's shared folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""
