"""quarry: data-mining jobs on Spark.

Subpackages:

- ``sources``: readers with declared schemas and the sheet-to-long-table reader.
- ``functions``: column expressions (cell parsing, names, text).
- ``operators``: DataFrame operators (profiles, imputation, numbering, splits,
  encoders, statistics, time series, text features, metrics).
- ``models``: distributed model fitting (linear, trees, neighbours, Gaussian,
  word vectors, classifier families).
- ``plans``: the jobs, one module per data set, each a function of
  ``(spark, data_dir)``.
- ``streaming``: in-place upserts and streaming ingest of sheet exports.
"""
