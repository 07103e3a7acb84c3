"""Weather and air-quality data pipelines and analytics on Spark."""

__version__ = "0.1.0"
