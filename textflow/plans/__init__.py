"""Named jobs over a folder of tables.

Each job is a function ``(spark, tables_dir) -> DataFrame`` that reads the tables it
needs from ``tables_dir`` (one ``NAME.parquet`` per table) and returns its result.
Some modules also hold DuckDB SQL constants that state the same result over the
same tables; the tests compare the two.
"""
