"""Job-advertising event processing on Spark: from raw tracking rows to hourly facts and reports."""

__version__ = "0.1.0"
