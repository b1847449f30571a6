"""Column expressions for dirty numbers, dates, text, lists and CSV records.

Each function takes column names and returns a native Spark expression; none uses a Python UDF.
"""
