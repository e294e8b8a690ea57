SELECT run_id, pair, timeframe, market_condition,
       coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y%m%d_%H%M%S'),
                try_strptime(timestamp, '%Y-%m-%dT%H:%M:%SZ')) AS run_time,
       total_trades, threshold, initial_capital, final_capital, profit, profit_pct, win_rate, avg_profit, max_profit,
       max_loss, profit_factor, total_fee, hodl_return, outperformance, settings
FROM (SELECT DISTINCT ON (run_id) * FROM run_log)
