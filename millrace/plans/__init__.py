"""Named queries: functions of ``(spark, data_dir)`` that read the operational tables."""
