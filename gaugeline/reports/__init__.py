"""Batch reports: functions that transform message logs into report DataFrames."""
