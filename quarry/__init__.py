"""quarry: batch and streaming analytics jobs written on Spark DataFrames.

The package is split by role:

* ``quarry.sources``   readers, parsers and sinks (text, CSV, Parquet, points, links)
* ``quarry.functions`` Column expressions shared by the jobs (splitting, trimming, bands)
* ``quarry.operators`` DataFrame-to-DataFrame operators (relational, graph, spatial,
  windows, text, machine learning)
* ``quarry.plans``     the named jobs: each reads its tables from a data folder and
  returns one DataFrame
* ``quarry.streaming`` Structured Streaming sources, sinks and stateful jobs

Every job is declarative: Spark's optimizer chooses join strategies, pushes filters
into the Parquet scans and prunes columns. No job collects rows to the driver other
than scalars and fitted model parameters.
"""

__version__ = "0.1.0"
