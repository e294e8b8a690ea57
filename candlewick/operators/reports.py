"""Performance tables over positions, equity and bars."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.functions import finite, running, safe_div
from candlewick.operators.trades import DEFAULT, TradeParams

INF = float("inf")


def trade_stats(positions: DataFrame, series: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Counts, win rate, return extremes and profit factor per series (zeros without positions).

    ``series`` lists the series to report (one row per key), so series without
    any position still get a row.
    """
    pnl, pct = F.col("pnl"), F.col("pnl_pct")
    gains = F.sum(F.when(pct > 0, pct).otherwise(F.lit(0.0)))
    losses = F.sum(F.when(pct < 0, pct).otherwise(F.lit(0.0)))
    agg = positions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("total_trades"),
        F.count_if(pnl > 0).alias("wins"),
        F.count_if(pnl <= 0).alias("losses"),
        F.avg(pct).alias("avg_profit"),
        F.max(pct).alias("max_profit"),
        F.min(pct).alias("max_loss"),
        F.when(losses < 0, F.abs(gains / losses)).otherwise(F.lit(INF)).alias("profit_factor"),
    ).withColumn("win_rate", 100.0 * F.col("wins") / F.col("total_trades"))
    out = series.select(*keys).distinct().join(agg, list(keys), "left")
    zero_l, zero_d = F.lit(0).cast("long"), F.lit(0.0)
    return out.select(
        *keys,
        F.coalesce("total_trades", zero_l).alias("total_trades"),
        F.coalesce("wins", zero_l).alias("wins"),
        F.coalesce("losses", zero_l).alias("losses"),
        F.coalesce("win_rate", zero_d).alias("win_rate"),
        F.coalesce("avg_profit", zero_d).alias("avg_profit"),
        F.coalesce("max_profit", zero_d).alias("max_profit"),
        F.coalesce("max_loss", zero_d).alias("max_loss"),
        F.coalesce("profit_factor", zero_d).alias("profit_factor"),
    )


def exit_reason_stats(positions: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Count and profit statistics per series and exit reason."""
    return positions.groupBy(*keys, "exit_reason").agg(
        F.count(F.lit(1)).alias("trades"),
        F.avg("pnl").alias("avg_pnl"),
        F.sum("pnl").alias("total_pnl"),
        F.avg("pnl_pct").alias("avg_pnl_pct"),
        F.min("pnl_pct").alias("min_pnl_pct"),
        F.max("pnl_pct").alias("max_pnl_pct"),
    )


def fee_analysis(stats: DataFrame, params: TradeParams = DEFAULT, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Estimated fees from the trade count and mean return (not summed from fills)."""
    entry_fee = F.col("total_trades") * params.amount * params.fee
    return (
        stats.withColumn("entry_fee", entry_fee.cast("double"))
        .withColumn("exit_fee", F.col("entry_fee") * (1 + F.col("avg_profit") / 100))
        .withColumn("total_fee", F.col("entry_fee") + F.col("exit_fee"))
        .withColumn("fee_pct", 100 * F.col("total_fee") / params.capital)
        .select(*keys, "entry_fee", "exit_fee", "total_fee", "fee_pct")
    )


def holding_return(positions: DataFrame, bars: DataFrame, series: DataFrame,
                   keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Buy-and-hold percent return over each series' trading period.

    From the close of the first bar at or after the first entry to the close of
    the bar nearest the last exit (the later bar on a tie); 0 with fewer than
    two positions or without such bars. One bounds row per series is joined to
    that series' bars.
    """
    bounds = positions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.min("entry_date").alias("_first"), F.max("exit_date").alias("_last")
    ).filter(F.col("_n") >= 2)
    dist = F.abs(F.unix_micros("ts") - F.unix_micros("_last"))
    picked = (
        bars.select(*keys, "ts", "close").join(bounds, list(keys))
        .groupBy(*keys)
        .agg(
            F.min_by("close", F.when(F.col("ts") >= F.col("_first"), F.col("ts"))).alias("_start"),
            F.min_by("close", F.struct(dist.alias("d"), (-F.unix_micros("ts")).alias("t"))).alias("_end"),
        )
    )
    hodl = (safe_div(F.col("_end"), F.col("_start")) - 1) * 100
    return (
        series.select(*keys).distinct().join(picked, list(keys), "left")
        .select(*keys, F.coalesce(hodl, F.lit(0.0)).alias("hodl_return"))
    )


def market_condition(hodl: Column, trades: Column, band: float = 1.0) -> Column:
    """UNKNOWN without trades, SIDEWAYS inside the band, else UPTREND or DOWNTREND."""
    return (
        F.when(trades == 0, F.lit("UNKNOWN"))
        .when(F.abs(hodl) < band, F.lit("SIDEWAYS"))
        .when(hodl > 0, F.lit("UPTREND"))
        .otherwise(F.lit("DOWNTREND"))
    )


def run_summary(stats: DataFrame, fees: DataFrame, hodl: DataFrame, equity: DataFrame, run_time: Column,
                threshold: float = 0.001, params: TradeParams = DEFAULT,
                keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """One run-history record per series."""
    final = equity.groupBy(*keys).agg(F.max_by("equity", "date").alias("final_capital"))
    df = stats.join(fees, list(keys), "left").join(hodl, list(keys), "left").join(final, list(keys), "left")
    profit = F.col("final_capital") - params.capital
    df = df.withColumns({
        "profit": profit,
        "profit_pct": 100 * profit / params.capital,
    })
    outperf = F.when(F.col("total_trades") == 0, F.lit(0.0)).otherwise(F.col("profit_pct") - F.col("hodl_return"))
    return df.select(
        F.col("symbol").alias("pair"),
        "timeframe",
        market_condition(F.col("hodl_return"), F.col("total_trades")).alias("market_condition"),
        run_time.alias("run_time"),
        "total_trades",
        F.lit(threshold).alias("threshold"),
        F.lit(params.capital).alias("initial_capital"),
        "final_capital", "profit", "profit_pct", "win_rate", "avg_profit", "max_profit", "max_loss",
        "profit_factor", "total_fee", "hodl_return",
        outperf.alias("outperformance"),
    )


def pnl_histogram(positions: DataFrame, bins: int = 10, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Equal-width histogram of ``pnl_pct`` per series, empty bins included."""
    rng = positions.groupBy(*keys).agg(F.min("pnl_pct").alias("_lo"), F.max("pnl_pct").alias("_hi"))
    width = (F.col("_hi") - F.col("_lo")) / bins
    rng = rng.withColumn("_w", width)
    bin_of = F.when(F.col("_w") == 0, F.lit(1)).otherwise(
        F.least(F.floor((F.col("pnl_pct") - F.col("_lo")) / F.col("_w")) + 1, F.lit(bins))
    ).cast("int")
    counts = positions.join(rng, list(keys)).groupBy(*keys, bin_of.alias("bin")).agg(
        F.count(F.lit(1)).alias("positions")
    )
    grid = rng.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        grid.join(counts, [*keys, "bin"], "left")
        .select(
            *keys, F.col("bin").cast("int").alias("bin"),
            (F.col("_lo") + (F.col("bin") - 1) * F.col("_w")).alias("bin_low"),
            (F.col("_lo") + F.col("bin") * F.col("_w")).alias("bin_high"),
            F.coalesce("positions", F.lit(0).cast("long")).alias("positions"),
        )
    )


def pnl_density(positions: DataFrame, points: int = 200, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Gaussian kernel density of ``pnl_pct`` on an even grid, bandwidth s*n^(-1/5).

    Each position adds its kernel to the ``points`` grid values of its series
    where it sits; the sums are partial aggregates by (series, point) before
    the shuffle, so positions of one busy series are spread over many tasks and
    only ``points`` rows per series and task are shuffled.
    """
    st = positions.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"), F.stddev_samp("pnl_pct").alias("_s"),
        F.min("pnl_pct").alias("_lo"), F.max("pnl_pct").alias("_hi"),
    ).filter((F.col("_n") >= 2) & (F.col("_s") > 0))
    st = st.withColumn("_h", F.col("_s") * F.pow(F.col("_n"), -0.2))
    start, stop = F.col("_lo") - 3 * F.col("_h"), F.col("_hi") + 3 * F.col("_h")
    x = start + F.col("point") * (stop - start) / (points - 1)
    kernel = F.exp(-F.pow(F.col("x") - F.col("pnl_pct"), 2) / (2 * F.pow(F.col("_h"), 2)))
    return (
        positions.select(*keys, "pnl_pct").join(st, list(keys))
        .withColumn("point", F.explode(F.sequence(F.lit(0), F.lit(points - 1))))
        .withColumn("x", x)
        .groupBy(*keys, "point", "x", "_n", "_h")
        .agg(F.sum(kernel).alias("_k"))
        .select(*keys, F.col("point").cast("int"), "x",
                (F.col("_k") / (F.col("_n") * F.col("_h") * math.sqrt(2 * math.pi))).alias("density"))
    )


def pnl_box_stats(positions: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Quartiles (linear interpolation), 1.5-IQR whiskers and outlier counts per exit reason.

    Exact quartiles come from a sorted window (which spills) rather than an
    in-memory percentile buffer: the two order statistics around q*(n-1) are
    picked by row number and interpolated.
    """
    grp = [*keys, "exit_reason"]
    x = F.col("pnl_pct")
    df = positions.withColumns({
        "_rn": F.row_number().over(Window.partitionBy(*grp).orderBy("pnl_pct")) - 1,
        "_n": F.count(F.lit(1)).over(Window.partitionBy(*grp)),
    })
    aggs = []
    for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75)):
        pos = (F.col("_n") - 1) * q
        lo = F.floor(pos)
        hi = F.least(lo + 1, F.col("_n") - 1)
        aggs += [
            F.max(F.when(F.col("_rn") == lo, x)).alias(f"_{name}_lo"),
            F.max(F.when(F.col("_rn") == hi, x)).alias(f"_{name}_hi"),
            F.first(pos - lo).alias(f"_{name}_f"),
        ]
    q = df.groupBy(*grp).agg(*aggs).select(
        *grp,
        *[(F.col(f"_{n}_lo") + F.col(f"_{n}_f") * (F.col(f"_{n}_hi") - F.col(f"_{n}_lo"))).alias(n)
          for n in ("q1", "median", "q3")],
    )
    iqr = F.col("q3") - F.col("q1")
    lo_fence, hi_fence = F.col("q1") - 1.5 * iqr, F.col("q3") + 1.5 * iqr
    return (
        positions.join(q, grp)
        .groupBy(*grp, "q1", "median", "q3")
        .agg(
            F.min(F.when(x >= lo_fence, x)).alias("whisker_low"),
            F.max(F.when(x <= hi_fence, x)).alias("whisker_high"),
            F.count_if((x < lo_fence) | (x > hi_fence)).alias("outliers"),
        )
        .select(*grp, "q1", "median", "q3", "whisker_low", "whisker_high", "outliers")
    )


def cumulative_pnl(positions: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Running, uncompounded sum of ``pnl_pct`` by exit time (then entry time)."""
    w = Window.partitionBy(*keys).orderBy("exit_date", "entry_date").rowsBetween(Window.unboundedPreceding, 0)
    return positions.withColumn("cum_pnl_pct", F.sum("pnl_pct").over(w)).select(
        *keys, "exit_date", "entry_date", "pnl_pct", "cum_pnl_pct"
    )


def benchmark_curve(equity: DataFrame, frame: DataFrame, params: TradeParams = DEFAULT,
                    keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Buy-and-hold equity next to the strategy equity and outperformance as a ratio in percent."""
    closes = frame.select(*keys, F.col("ts").alias("date"), "close")
    df = equity.join(closes, [*keys, "date"], "left")
    first_close = F.first("close").over(running(keys, order="date"))
    df = df.withColumn("hodl_equity", F.col("close") / first_close * params.capital)
    return df.select(*keys, "date", "equity", "hodl_equity",
                     ((safe_div(F.col("equity"), F.col("hodl_equity")) - 1) * 100).alias("outperformance"))


def regime_trade_stats(positions: DataFrame, regimes: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Trade outcomes grouped by the regime flags of each position's entry bar."""
    flags = regimes.select(*keys, F.col("ts").alias("entry_date"), "volatility_regime", "trend_regime",
                           "range_regime")
    grp = [*keys, "volatility_regime", "trend_regime", "range_regime"]
    return (
        positions.join(flags, [*keys, "entry_date"], "left")
        .groupBy(*grp)
        .agg(
            F.count(F.lit(1)).alias("trades"),
            F.count_if(F.col("pnl") > 0).alias("wins"),
            F.avg("pnl_pct").alias("avg_pnl_pct"),
            F.sum("pnl").alias("total_pnl"),
        )
        .withColumn("win_rate", 100.0 * F.col("wins") / F.col("trades"))
        .select(*grp, "trades", "wins", "win_rate", "avg_pnl_pct", "total_pnl")
    )


def trade_summary_every(positions: DataFrame, every: int = 10, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Cumulative trade statistics at the first exit and every ``every``-th exit."""
    w = Window.partitionBy(*keys).orderBy("exit_date", "entry_date")
    cum = w.rowsBetween(Window.unboundedPreceding, 0)
    df = positions.withColumns({
        "exits": F.row_number().over(w).cast("long"),
        "wins": F.sum(F.when(F.col("pnl") > 0, 1).otherwise(0)).over(cum).cast("long"),
        "total_pnl": F.sum("pnl").over(cum),
        "avg_pnl_pct": F.avg("pnl_pct").over(cum),
        "max_pnl_pct": F.max("pnl_pct").over(cum),
        "min_pnl_pct": F.min("pnl_pct").over(cum),
    })
    df = df.filter((F.col("exits") == 1) | (F.col("exits") % every == 0))
    return df.select(
        *keys, "exit_date", "exits", "wins", (F.col("exits") - F.col("wins")).alias("losses"),
        (100.0 * F.col("wins") / F.col("exits")).alias("win_rate"),
        "total_pnl", "avg_pnl_pct", "max_pnl_pct", "min_pnl_pct",
    )


def max_drawdown(equity: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Largest peak-to-trough fall of the equity curve per series, in percent of the peak.

    The running peak is a window maximum; the deepest point is picked with a
    partial aggregate, so each series costs one sort and no collection.
    """
    peak = F.max("equity").over(running(keys, order="date"))
    dd = equity.withColumn("_peak", peak).withColumn("_dd", (F.col("equity") / F.col("_peak") - 1) * 100)
    worst = F.min_by(F.struct("_dd", "_peak", "equity", "date"), F.struct("_dd", "date"))
    return dd.groupBy(*keys).agg(worst.alias("w"), F.max("equity").alias("peak_equity")).select(
        *keys,
        F.col("peak_equity"),
        F.col("w._peak").alias("drawdown_peak"),
        F.col("w.equity").alias("drawdown_trough"),
        F.col("w.date").alias("trough_date"),
        F.col("w._dd").alias("max_drawdown_pct"),
    )


def symbol_correlations(bars: DataFrame, hours: int = 4) -> DataFrame:
    """Pearson correlation of the one-bar returns of every two symbols, over the times at which both have one.

    ``bars`` holds one bar per symbol and ``ts``, ``hours`` long. A bar after a gap
    has no return. Symbols meet by time, so work spreads over the times and is
    summed up before the shuffle; the result has a row for each pair with two
    or more common times, with a missing correlation if one of them never moved.
    """
    w = Window.partitionBy("symbol").orderBy("ts")
    follows = F.unix_micros("ts") - F.unix_micros(F.lag("ts").over(w)) == hours * 3_600_000_000
    returns = bars.select("symbol", "ts", F.when(follows, F.col("close") / F.lag("close").over(w) - 1).alias("x")).where("x is not null")
    a = returns.select("ts", F.col("symbol").alias("symbol_a"), "x")
    b = returns.select("ts", F.col("symbol").alias("symbol_b"), F.col("x").alias("y"))
    moved = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    return a.join(b, "ts").where("symbol_a < symbol_b").groupBy("symbol_a", "symbol_b").agg(
        F.count("*").alias("bars"),
        F.when(moved, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr("x", "y")))).alias("correlation"),
    ).where("bars >= 2")


def backtest_gap(votes: DataFrame, live_votes: DataFrame, positions: DataFrame, live_positions: DataFrame,
                 keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Per series of ``votes``: how often live signals differ from the backtest's, and how far the results are apart.

    ``bars`` counts those that both have a vote for. A series without closed positions has zeros.
    """
    live = live_votes.select(*keys, "bar_time", F.col("signal").alias("live_signal"))
    out = votes.join(live, [*keys, "bar_time"], "left").groupBy(*keys).agg(
        F.count("live_signal").alias("bars"),
        F.count_if(F.col("signal") != F.col("live_signal")).alias("differing_signals"))
    for name, closed in (("backtest", positions), ("live", live_positions)):
        results = closed.groupBy(*keys).agg(F.count("*").alias(f"{name}_trades"), F.count_if(F.col("pnl") > 0).alias(f"{name}_wins"),
                                            F.sum("pnl").alias(f"{name}_pnl"))
        out = out.join(results, list(keys), "left")
    return out.fillna(0).withColumn("pnl_gap", F.col("live_pnl") - F.col("backtest_pnl"))


def funding_coverage(entries: DataFrame, balances: DataFrame, markets: DataFrame, links: DataFrame,
                     amount: float = 10.0) -> DataFrame:
    """Per account, quote currency and day: live entries, and how many of them the balance of the moment could fund.

    ``entries`` has ``symbol`` and ``moment``. An entry counts for each account
    that trades its symbol then (``links``). A balance that is missing, negative
    or not finite funds nothing; entries of one moment share the balance.
    """
    at_once = entries.groupBy("symbol", "moment").agg(F.count("*").alias("entries"))
    trading = (F.col("enabled_at") <= F.col("moment")) & (F.col("disabled_at").isNull() | (F.col("disabled_at") > F.col("moment")))
    due = at_once.join(links.select("account_id", "symbol", "enabled_at", "disabled_at"), "symbol").filter(trading)
    due = due.select("account_id", "symbol", "moment", "entries").distinct()
    quotes = markets.select("symbol", F.col("quote_asset").alias("asset")).distinct()
    due = due.join(quotes, "symbol").groupBy("account_id", "asset", "moment").agg(F.sum("entries").alias("entries"))

    free = F.when(finite(F.col("free")) & (F.col("free") >= 0), F.floor(F.col("free") / amount)).otherwise(0)
    known = balances.select("account_id", "asset", F.col("ts").alias("moment"), "snapshot_id", free.cast("long").alias("capacity"))
    # At one moment balances come first, so that an entry sees the newest of them.
    timeline = known.unionByName(due, allowMissingColumns=True)
    before = Window.partitionBy("account_id", "asset").orderBy("moment", F.col("entries").isNotNull(), "snapshot_id")
    funded = F.least("entries", F.coalesce(F.last("capacity", ignorenulls=True).over(before), F.lit(0)))
    return timeline.withColumn("funded", funded).filter("entries is not null").groupBy(
        "account_id", "asset", F.to_date("moment").alias("day")).agg(
        F.sum("entries").alias("entries"), F.sum("funded").alias("funded"))
