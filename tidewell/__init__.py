"""tidewell: keyed tables, cell stores and message streams on Spark DataFrames.

The package is organised by layer:

* ``functions``  - column expressions (tokenising, UTF-8 repair, hashing, formatting)
* ``operators``  - DataFrame -> DataFrame transforms (keyed folds, cells, messages, people, words)
* ``sources``    - readers and writers (tables, files, JDBC, catalog, message logs)
* ``streaming``  - Structured Streaming jobs and the run helpers they share
* ``plans``      - ready-made queries over a folder of input tables, each ``(spark, folder) -> DataFrame``
"""

__all__ = ["functions", "operators", "sources", "streaming", "plans"]
