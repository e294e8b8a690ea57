"""Structured Streaming operators: live bars, de-duplication, signals, balances and positions."""
