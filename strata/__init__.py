"""strata: layered (bronze / silver / gold) batch analytics on PySpark.

Landing extracts are appended to an append-only bronze layer, each table's
batches are upserted by primary key into a versioned silver layer, and gold
marts are rebuilt from silver.  Every layer table is plain Parquet with a small
history table beside it, so history, time travel and restore work without a
table-format library.  All data work is expressed with the DataFrame API so
Catalyst plans it and it scales with the cluster.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
