"""Predefined jobs and reports. Each takes a SparkSession and input directory and returns a DataFrame.

Jobs with an `output_dir` also write their results there.
"""
