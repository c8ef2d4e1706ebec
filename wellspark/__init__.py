"""Oil and gas production analytics on Apache Spark.

``functions`` builds column expressions, ``operators`` provides DataFrame transformations,
``sources`` reads and writes tables, ``streaming`` updates tables incrementally, and ``plans``
composes them into jobs that take a SparkSession and the location of the source tables.
"""

__version__ = "0.1.0"
