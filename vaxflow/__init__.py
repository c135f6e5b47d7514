"""vaxflow: vaccination-record analytics and integrity jobs on Apache Spark.

Every job is a plain function from Spark DataFrames to a DataFrame. Tables are
read from Parquet with declared schemas (``vaxflow.sources``), versioned feeds are
reduced to their current rows (``vaxflow.functions.current``), and the reports,
checks, changes, merges and streams live in ``vaxflow.operators``,
``vaxflow.plans`` and ``vaxflow.streaming``.
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
