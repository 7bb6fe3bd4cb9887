"""End-to-end jobs over a lake root.

Each job takes the Spark session and the root folder holding the lake's tables
(``<root>/<table>.parquet``), runs one piece of the lake's data work, writes what the job
publishes, and returns its result as a DataFrame. Some modules also carry reference SQL
(``*_SQL`` constants) that states the same result over the raw tables; the test suite
runs it with DuckDB and compares.
"""
