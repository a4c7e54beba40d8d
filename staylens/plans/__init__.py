"""Jobs: functions of (spark, data_dir) that read the stored tables and run operators."""
