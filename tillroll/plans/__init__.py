"""Runnable jobs over a folder of landed tables.

Each public function takes ``(spark, data_dir)`` (plus keyword parameters)
and returns a DataFrame; jobs with sinks write below the session's shared
checkpoint folder unless given an output folder.
"""
