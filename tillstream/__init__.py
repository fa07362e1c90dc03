"""Load, stream and analyse a retail bank's transactions on Apache Spark."""

__version__ = "0.1.0"
