"""Logical plans of the reports: functions from DataFrames to lazy DataFrames."""
