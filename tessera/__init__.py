"""tessera: transaction analytics, grid-density hotspots and text-line work on Spark.

Every operator is a function from DataFrames to a lazy DataFrame; see the
subpackages ``functions``, ``sources``, ``operators``, ``plans`` and ``streaming``.
"""

__version__ = "0.1.0"
