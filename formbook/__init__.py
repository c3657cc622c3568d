"""Score players against season baselines and track their career trends with Spark."""

__version__ = "0.1.0"
