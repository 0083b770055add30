"""Entry points with the signature ``(spark, data_dir)`` that run each job on a snapshot folder.

Jobs that write data use their own sandbox, so they can run on real data without modifying a real
lake or warehouse. Where a result can be expressed in plain SQL, the function is followed by a
reference query in a constant named after it. Reference queries use DuckDB's dialect, favour clarity
over performance, and provide the expected results for the tests.
"""
