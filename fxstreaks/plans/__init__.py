"""Jobs over a folder of stored tables.

Each job takes ``(spark, root)``, where ``root`` holds one Parquet table per
name, reads what it needs and returns a DataFrame.  Jobs that publish files
write them under the session's shared work folder and return what they read
back.  Where a job's result can be stated in plain SQL, the module keeps that
SQL beside the job as a constant; the tests run it on DuckDB and compare.
"""
