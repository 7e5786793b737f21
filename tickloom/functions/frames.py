"""Indicators over window frames. Frames are row-based, so they span data gaps and session boundaries."""

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

SHORT_WINDOW_ROWS = 5
LONG_WINDOW_ROWS = 20


def trailing_window(window: WindowSpec, num_rows: int) -> WindowSpec:
    """Return a window over the current row and up to ``num_rows - 1`` preceding rows."""
    return window.rowsBetween(1 - num_rows, 0)


def moving_average(
    window: WindowSpec, num_rows: int, value_col: str = "close_price"
) -> Column:
    """Return the mean over the last ``num_rows`` rows. Nulls count toward the frame size but not the mean."""
    return F.avg(value_col).over(trailing_window(window, num_rows))


def sma_5(window: WindowSpec) -> Column:
    """Return the 5-row simple moving average of the close price."""
    return moving_average(window, SHORT_WINDOW_ROWS)


def sma_20(window: WindowSpec) -> Column:
    """Return the 20-row simple moving average of the close price."""
    return moving_average(window, LONG_WINDOW_ROWS)


def volatility(
    window: WindowSpec,
    num_rows: int = SHORT_WINDOW_ROWS,
    value_col: str = "close_price",
) -> Column:
    """Return the rolling sample standard deviation of prices (not returns), or null with fewer than two values."""
    return F.stddev_samp(value_col).over(trailing_window(window, num_rows))


def standard_indicators(window: WindowSpec) -> dict[str, Column]:
    """Return the processed table's three indicators, which need a lookback of ``LONG_WINDOW_ROWS - 1`` rows."""
    return {
        "sma_5": sma_5(window),
        "sma_20": sma_20(window),
        "volatility": volatility(window),
    }


def neighbor_values(
    window: WindowSpec, value_col: Column | str, before: int, after: int = 0
) -> Column:
    """Return an array of values from ``before`` rows back to ``after`` rows ahead, null-padded at partition edges."""
    return F.array(
        *(
            F.lead(value_col, offset).over(window)
            for offset in range(-before, after + 1)
        )
    )


def array_median(values: Column) -> Column:
    """Return the median of an array's non-null values, averaging the middle two if their count is even."""
    sorted_values = F.sort_array(values, asc=False)
    count = F.size(F.array_compact(values))
    upper = F.get(sorted_values, F.shiftright(count - 1, 1))
    lower = F.get(sorted_values, F.shiftright(count, 1))
    return lower / 2 + upper / 2
