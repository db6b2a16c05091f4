"""Built-in queries over a directory of the standard tables.

Each query takes a Spark session and that directory and returns a DataFrame. Any writes go to a new
directory under ``spark.checkpoint.dir``. Queries expressible in plain SQL have a constant next to
them with the DuckDB reference query, and the tests check that both return the same result.
"""
