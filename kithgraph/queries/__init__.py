"""Predefined queries over a directory of the tables in `kithgraph.sources.tables`.

Each query takes ``(spark, data_dir)``, passes the tables to an operator or job, and returns a
DataFrame. Any job output is written to scratch space; call the job directly to persist it.

Where a query can be expressed in plain SQL, an accompanying ``<QUERY>_SQL`` constant gives a reference
implementation in DuckDB's dialect, not designed to scale. The tests compare the two.
"""

from datetime import date

# The snapshot date of the tables, and the as-of date for reported ages.
SNAPSHOT_DATE = date(2024, 6, 1)
REPORT_DATE = date(2024, 6, 15)
