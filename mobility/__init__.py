"""Taxi trip and weather analytics on PySpark.

``plans`` and ``streaming`` contain the runnable jobs. They are built from ``operators`` and
``models`` (DataFrame transformations), ``functions`` (column expressions) and ``sources``
(readers and writers).
"""

__version__ = "0.1.0"
