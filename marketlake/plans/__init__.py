"""Named jobs over a folder of input tables.

Each job is a function ``(spark, data_dir, ...) -> DataFrame`` that reads the
tables it needs from ``data_dir`` and composes operators into one lazy plan.
Where a job's result can be stated in plain SQL, the SQL sits beside it as a
constant, and the tests compare the two.
"""
