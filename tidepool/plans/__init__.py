"""End-to-end jobs over a landing folder of tables.

Each job takes ``(spark, tables)`` where ``tables`` is the folder holding the landing-zone
tables (``topic_log.parquet``, ``line_arrivals.parquet`` and so on) and returns a DataFrame.
Jobs that write output put it below the session's checkpoint folder and return a read of it.
"""
