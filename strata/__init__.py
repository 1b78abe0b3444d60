"""strata: a layered sales warehouse built from landed files, on Spark.

Landed customer snapshots, order headers, order lines, products and categories
are read under declared schemas (raw layer), cleaned (silver layer) and shaped
into a star schema with a type-2 customer history (gold layer).  Reports,
data-quality checks, incremental loads and streaming jobs are built on top.

Every job is a composition of DataFrame operations, so Catalyst plans it and
the work runs on the executors; nothing is collected to the driver beyond a
handful of per-partition statistics.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
