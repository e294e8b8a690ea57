"""Column-level helpers shared by the operators."""

from candlewick.functions.columns import (
    finite,
    finite_or_null,
    flag,
    safe_div,
    series_window,
    trailing,
    running,
)

__all__ = ["finite", "finite_or_null", "flag", "safe_div", "series_window", "trailing", "running"]
