"""Supermarket catalogue ingestion and price analytics on PySpark.

The layers build on each other in this order: ``functions`` (column expressions), ``operators``
(DataFrame transformations), ``sources`` (readers and writers), then ``plans`` and ``streaming`` (end-to-end jobs).
"""

__version__ = "0.1.0"
