"""eventide: user-behaviour analytics for an online shop on Spark DataFrames.

Every analysis is a function from DataFrames to a DataFrame, built from the
operators in :mod:`eventide.operators` and run by Catalyst. The jobs in
:mod:`eventide.plans` read the shop's seven raw event feeds (behaviour log,
web-server log, app-market events, ad clicks, logins, order events and payment
receipts); :mod:`eventide.streaming` runs the same logic on Structured Streaming.
"""

__all__ = ["session"]
