"""Ready-made jobs.  Each public function takes ``(spark, base_dir)`` - the folder
holding the input tables - and returns the job's result as a lazy DataFrame.

Where plain SQL can state a job's result, the module also carries that SQL as a
constant (DuckDB dialect, tables registered as views under their own names), used
by the tests to check the Spark plan against an independent engine.
"""
