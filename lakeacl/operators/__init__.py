"""Operators: functions from DataFrames to DataFrames, each one piece of data work."""
