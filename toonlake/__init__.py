"""toonlake: a Spark-native warehouse, BI and recommendation engine for a catalogue of
animated titles and their user ratings.

Every operator is a plain ``DataFrame -> DataFrame`` function; the ``plans`` package wires them
into the jobs a data team runs (warehouse build, incremental sync, recommender training).
"""

__all__ = ["__version__"]
__version__ = "0.1.0"
