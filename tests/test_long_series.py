"""Series cut into parts get the same indicators as in one pass."""

import numpy as np
import pytest

from candlewick.operators.long_series import GROUPS, long_series_indicators
from candlewick.operators.recursive import recursive_indicators
from tests.builders import bars_df, walk


@pytest.mark.parametrize("part_bars", [60, 170])
def test_parts_equal_one_pass(spark, part_bars):
    rows = walk("AAA/USD", 700, 1, flat_every=17, null_volume_every=5) + walk("BBB/EUR", 90, 2, timeframe="4h", step_hours=4)
    rows += [r for i, r in enumerate(walk("GAP/USD", 900, 3)) if not 30 < i < 50 and not 300 < i < 640]
    rows += walk("ONE/USD", 1, 4) + walk("TEN/USD", 27, 5)
    bars = bars_df(spark, rows).repartition(5)
    want = recursive_indicators(bars, list(GROUPS)).toPandas()
    got = long_series_indicators(bars, list(GROUPS), part_bars).toPandas()
    assert len(got) == len(rows)
    want, got = (x.sort_values(["symbol", "ts"]).reset_index(drop=True) for x in (want, got))
    for name in got.columns[3:]:
        a, b = (x[name].to_numpy("float64") for x in (got, want))
        bad = np.flatnonzero(~np.isclose(a, b, rtol=1e-9, atol=1e-9, equal_nan=True))
        assert not len(bad), f"{name} differs in {len(bad)} rows, first {got.symbol[bad[0]]} {bad[0]}: {a[bad[0]]} and {b[bad[0]]}"
