"""Migration operators: functions from DataFrames to DataFrames."""
