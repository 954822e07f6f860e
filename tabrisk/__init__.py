"""Loan data preparation, risk summaries and default prediction models on PySpark."""

__version__ = "0.1.0"
