SELECT account_id,
       arg_max(asset, (ts, snapshot_id)) AS asset,
       arg_min(free, (ts, snapshot_id)) FILTER (WHERE free > 0) AS starting_balance,
       arg_max(free, (ts, snapshot_id)) AS current_balance,
       arg_max(free, (ts, snapshot_id)) >= 10 AS can_enter,
       max(ts) AS last_ts
FROM balances GROUP BY account_id
