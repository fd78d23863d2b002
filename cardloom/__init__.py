"""Card feature engineering and loyalty prediction from transaction logs, built on Spark."""

__version__ = "0.1.0"
