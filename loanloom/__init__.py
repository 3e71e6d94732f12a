"""Loan-portfolio analytics on Apache Spark: loan tapes, ledgers, KPIs and default scores."""

__version__ = "0.1.0"
