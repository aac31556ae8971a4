"""Predefined batch jobs.

Every job takes a SparkSession and the input directory and returns a DataFrame. Jobs that persist
or write data also take ``work_dir``; see :class:`moodmill.plans.workspace.Workspace`.
"""
