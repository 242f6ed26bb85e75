"""Runnable jobs over a folder of tables: each takes ``(spark, folder)`` plus
optional parameters and returns a DataFrame."""
