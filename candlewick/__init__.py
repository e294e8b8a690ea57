"""candlewick: market time-series analytics on Spark DataFrames.

Turns exchange klines and trade prints into clean bars, technical indicators,
candlestick patterns, regimes and multi-timeframe features; trains and applies
classifier ensembles with walk-forward validation; and evaluates signals as
trade, equity and performance tables, in batch and with Structured Streaming.
"""

SERIES_KEYS = ("symbol", "timeframe")

__all__ = ["SERIES_KEYS"]
