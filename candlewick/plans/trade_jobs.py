"""Signal and backtest jobs: ensemble votes, trades, equity and performance reports."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick import SERIES_KEYS
from candlewick.operators import ensemble as ens
from candlewick.operators import indicators as ind
from candlewick.operators import labels
from candlewick.operators import reports as rep
from candlewick.operators import trades as tr
from candlewick.operators.bars import timeframe_rollup
from candlewick.operators.metrics import classification_metrics as _metrics
from candlewick.operators.metrics import cv_summary as _cv
from candlewick.operators.recursive import recursive_indicators
from candlewick.plans.common import KEY_COLS, load_ohlcv
from candlewick.session import run_dir
from candlewick.sources.tables import read_table

KEYS = list(SERIES_KEYS)


def _votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens.ensemble_vote(read_table(spark, data_dir, "model_scores"))


def _frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return ens.trade_frame(load_ohlcv(spark, data_dir), _votes(spark, data_dir))


def _positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tr.trade_positions(_frame(spark, data_dir))


def _series(frame: DataFrame) -> DataFrame:
    return frame.select(*KEYS).distinct()


def ensemble_vote(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch blend of the latest member scores per bar, with buy/hold signals."""
    return _votes(spark, data_dir)


def strategy_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next-bar return and the return of following the prediction, per trade-frame row."""
    return tr.strategy_returns(_frame(spark, data_dir)).select(*KEY_COLS, "pred", "returns", "strategy")


def entry_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entry at the next open for every buy signal, with its barriers and buy-run ordinal."""
    return tr.entry_candidates(_frame(spark, data_dir))


def barrier_exits(spark: SparkSession, data_dir: str) -> DataFrame:
    """First take-profit, stop-loss or signal exit of every entry candidate."""
    return tr.barrier_exits(_frame(spark, data_dir))


def trade_positions(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Closed long-only positions, one at a time, with fee-adjusted profit; also written under ``folder``, by symbol."""
    positions = _positions(spark, data_dir)
    path = os.path.join(folder or run_dir(spark, "positions"), "positions")
    tr.write_positions(positions, path)
    return spark.read.schema(positions.schema).parquet(path).select(*positions.columns)


def stop_target_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each series' stop-loss and take-profit levels, ranked on its earlier signals and tried on the later ones."""
    return tr.stop_target_search(_frame(spark, data_dir))


def trade_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """BUY and SELL fills with value, fee and remaining cash."""
    return tr.trade_ledger(_frame(spark, data_dir))


def equity_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account value on every trade-frame bar."""
    return tr.equity_curve(_frame(spark, data_dir))


def benchmark_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold equity beside the strategy equity, with outperformance."""
    frame = _frame(spark, data_dir)
    return rep.benchmark_curve(tr.equity_curve(frame), frame)


def holding_return(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buy-and-hold return over each series' trading period."""
    frame = _frame(spark, data_dir)
    return rep.holding_return(tr.trade_positions(frame), load_ohlcv(spark, data_dir), _series(frame))


def cumulative_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running sum of position returns by exit time."""
    return rep.cumulative_pnl(_positions(spark, data_dir))


def trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade counts, win rate, extremes and profit factor per series."""
    frame = _frame(spark, data_dir)
    return rep.trade_stats(tr.trade_positions(frame), _series(frame))


def exit_reason_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Position statistics per series and exit reason."""
    return rep.exit_reason_stats(_positions(spark, data_dir))


def fee_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated trading fees per series."""
    return rep.fee_analysis(trade_stats(spark, data_dir))


def _summary(frame: DataFrame, bars: DataFrame, positions: DataFrame) -> DataFrame:
    stats = rep.trade_stats(positions, _series(frame))
    fees = rep.fee_analysis(stats)
    hodl = rep.holding_return(positions, bars, _series(frame))
    equity = tr.equity_curve(frame)
    return rep.run_summary(stats, fees, hodl, equity, F.current_timestamp())


def run_summary(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """One run-history record per series, appended to the history under ``folder``; returns that history."""
    frame = _frame(spark, data_dir).persist()
    positions = tr.trade_positions(frame).persist()
    summary = _summary(frame, load_ohlcv(spark, data_dir), positions)
    path = os.path.join(folder or run_dir(spark, "run_history"), "runs")
    summary.write.mode("append").parquet(path)
    positions.unpersist()
    frame.unpersist()
    return spark.read.parquet(path)


def pnl_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-bin histogram of position returns per series."""
    return rep.pnl_histogram(_positions(spark, data_dir), 10)


def pnl_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kernel density of position returns on a 200-point grid per series."""
    return rep.pnl_density(_positions(spark, data_dir), 200)


def pnl_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot statistics of position returns per exit reason."""
    return rep.pnl_box_stats(_positions(spark, data_dir))


def _regimes(bars: DataFrame) -> DataFrame:
    return recursive_indicators(ind.bollinger(bars), ["atr", "adx", "regimes"])


def regime_trade_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trade outcomes by the regime flags of the entry bar."""
    bars = load_ohlcv(spark, data_dir)
    frame = ens.trade_frame(bars, _votes(spark, data_dir))
    return rep.regime_trade_stats(tr.trade_positions(frame), _regimes(bars))


def _labelled_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = load_ohlcv(spark, data_dir)
    frame = ens.trade_frame(bars, _votes(spark, data_dir))
    target = labels.label_threshold(bars, 0.001).select(*KEY_COLS, "target")
    return frame.join(target, KEY_COLS)


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of ensemble predictions per walk-forward test fold."""
    return _metrics(_labelled_frame(spark, data_dir))


def cv_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and population deviation of the fold metrics, in percent."""
    return _cv(_metrics(_labelled_frame(spark, data_dir)))


def market_screener(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest bar of every series with RSI, %B, ADX, regimes and the latest ensemble signal."""
    bars = load_ohlcv(spark, data_dir)
    df = recursive_indicators(ind.bollinger(bars), ["rsi", "atr", "adx", "regimes"])
    latest = df.groupBy(*KEYS).agg(F.max_by(F.struct(
        "ts", "close", "rsi_14", "bb_pct", "adx", "volatility_regime", "trend_regime", "range_regime"
    ), "ts").alias("b")).select(*KEYS, "b.*")
    votes = _votes(spark, data_dir)
    last_vote = votes.groupBy(*KEYS).agg(
        F.max_by(F.struct(F.col("bar_time").alias("signal_time"), "signal", "pred_proba"), "bar_time").alias("v")
    ).select(*KEYS, "v.*")
    return latest.join(last_vote, KEYS, "left").select(
        *KEYS, "ts", "close", "rsi_14", "bb_pct", "adx", "volatility_regime", "trend_regime", "range_regime",
        "signal_time", "signal", "pred_proba",
    )


def signal_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """From member scores and clean bars: signals, positions, ledger and equity written as
    tables (positions partitioned by symbol), plus a run summary appended to the history.

    Returns the run summary.
    """
    out = run_dir(spark, "signal_backtest")
    bars = load_ohlcv(spark, data_dir)
    frame = ens.trade_frame(bars, _votes(spark, data_dir))
    frame = frame.persist()
    positions = tr.trade_positions(frame).persist()
    tr.write_positions(positions, os.path.join(out, "positions"))
    tr.trade_ledger(frame).write.parquet(os.path.join(out, "ledger"))
    tr.equity_curve(frame).write.parquet(os.path.join(out, "equity"))
    _summary(frame, bars, positions).write.mode("append").parquet(os.path.join(out, "run_history"))
    positions.unpersist()
    frame.unpersist()
    return spark.read.parquet(os.path.join(out, "run_history"))


def max_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest peak-to-trough fall of each series' backtest equity, in percent."""
    return rep.max_drawdown(tr.equity_curve(_frame(spark, data_dir)))


def confidence_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often prices really rise at each level of predicted probability, per ensemble member and for the live blend."""
    return ens.confidence_calibration(read_table(spark, data_dir, "model_scores"), load_ohlcv(spark, data_dir))


def symbol_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """How closely the four-hour returns of every two symbols move together."""
    bars = load_ohlcv(spark, data_dir)
    rolled = timeframe_rollup(bars).where("timeframe = '4h'").select("symbol", "ts", "close")
    return rep.symbol_correlations(rolled.unionByName(bars.where("timeframe = '4h'").select("symbol", "ts", "close")))
