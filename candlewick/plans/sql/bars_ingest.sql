SELECT symbol, timeframe, ts, open, high, low, close, volume, venue_id FROM clean_bars
