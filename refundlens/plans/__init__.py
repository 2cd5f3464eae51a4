"""Runnable jobs, one ``(spark, data_dir) -> DataFrame`` function per query."""
