"""Spark-native warehouse for credit-card statements.

Reads delivered statement files, cleans their fields, builds a star
schema (one transaction fact; date, card, category and merchant
dimensions), checks the load, and answers business questions about
spending, refunds, instalments, foreign purchases and rankings.
"""

__version__ = "0.1.0"
