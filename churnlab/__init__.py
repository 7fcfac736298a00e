"""PySpark churn and downgrade analytics for a subscription service's activity log."""

__version__ = "0.1.0"
