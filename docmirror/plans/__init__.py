"""Jobs: each wires operators to table locations and returns a DataFrame.

Every job takes ``(spark, base)`` where ``base`` is the folder holding the
catalogue's Parquet tables (``<base>/<table>.parquet``).
"""
