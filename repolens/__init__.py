"""repolens: commit-log and issue-tracker analytics on Spark.

Parses ``git log --numstat`` dumps and issue-tracker XML exports into typed
DataFrames, links commits to the issues they name, and computes reports on
activity, churn, bug fixes and pair programming, all as distributed Spark
jobs. See :mod:`repolens.jobs` for the entry points.
"""
