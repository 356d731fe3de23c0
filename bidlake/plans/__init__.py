"""Named jobs: each reads a table folder and returns its result DataFrame.

Every job takes ``(spark, base_dir)``, where ``base_dir`` is a folder holding
the input tables as ``<table>.parquet``.  Jobs that must write (snapshots,
partitioned tables, stores) write into a fresh folder under the session's
shared checkpoint folder and return what they wrote, read back.

Modules whose jobs can be stated in SQL also carry that SQL, in DuckDB's
dialect over views named like the input tables, as an independent check of
the Spark plan.
"""
