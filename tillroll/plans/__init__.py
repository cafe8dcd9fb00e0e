"""Jobs: the star refresh, validation, export-file loads, restatements and reports.

Each job takes a SparkSession and folder paths and returns DataFrames; the
loads also publish tables and views in the session catalog.
"""
