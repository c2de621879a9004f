"""Report operators: functions from DataFrames to DataFrames.

Each module also offers ``*_job(spark, tables_dir)`` entry points that read the
raw extracts under ``tables_dir`` and run one report end to end.
"""
