"""panelfit: price regression on housing-market panels, built on Spark DataFrames and MLlib.

Subpackages:

- ``sources``: declared-schema readers of the panels, CSV and Parquet sinks.
- ``functions``: column expressions (key hashes, text parsing, label transforms).
- ``operators``: DataFrame operators (current versions, cleaning, splits,
  features, metrics, least squares, tree models, tuning).
- ``plans``: end-to-end jobs over a folder of tables, one per report or table.
- ``streaming``: restartable ingest and scoring of arriving publications.
"""

__version__ = "0.1.0"
