"""Spark jobs for bank-transfer and card-payment analytics.

The package decodes topic messages into typed tables, reports money received per
bank and per week, keeps running totals with Structured Streaming, segments card
customers by payment channel and migrates the relational transfer table into a
document store.  Every operator is a ``DataFrame -> DataFrame`` function built
from Spark's own expressions; sources and sinks sit at the edges.
"""

__version__ = "0.1.0"
