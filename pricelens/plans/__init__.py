"""End-to-end jobs over stored tables.

Each job takes a SparkSession and the folder holding the stored tables as
``<name>.parquet`` and returns a DataFrame.  Jobs that must write results put
them in a new run folder under the shared working folder.
"""
