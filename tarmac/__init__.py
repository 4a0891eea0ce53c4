"""tarmac: PySpark jobs for an airline warehouse, order syncs, staff and order
analytics, tabular models, and image and embedding tables.

Every job is a lazy DataFrame plan over Parquet source tables; Catalyst picks
the physical strategy. Subpackages:

- ``sources``: table readers, CSV/TSV/UTF-16 text files, JDBC extracts, image decoding.
- ``functions``: column expressions (dates, text, numbers, arrays, geography).
- ``operators``: DataFrame -> DataFrame building blocks (numbering, windows,
  group comparisons, percentiles, folds, metrics, nearest neighbours, upserts).
- ``ml``: Spark ML model fitting, tree tables, early stopping, TreeSHAP.
- ``plans``: the jobs themselves, one function per report or load.
- ``streaming``: Structured Streaming versions of the incremental loads.
"""

__version__ = "0.1.0"
