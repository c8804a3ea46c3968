"""Quarterly profitability analytics over company filings and macroeconomic series, on Apache Spark."""

__version__ = "0.1.0"
