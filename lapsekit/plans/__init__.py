"""Runnable jobs over a folder of the workload's tables.

Each public function takes ``(spark, tables_dir)`` and returns the job's
result as a DataFrame; SQL constants next to them state the same result for
an independent engine and are used by the tests.
"""
