"""Popularity and sentiment analytics for catalogues of talk videos, on Apache Spark.

The package is layered; each layer depends only on those listed before it:

* ``functions``: column expressions.
* ``sources``: reading and writing Parquet, CSV, databases and the warehouse.
* ``operators``: DataFrame transformations and the two models.
* ``plans`` and ``streaming``: batch and streaming jobs, each a function of ``(spark, data_dir)``.
"""
