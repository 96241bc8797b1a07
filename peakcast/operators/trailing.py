"""Trailing-window aggregates whose cost is independent of the window width.

Spark recomputes a sliding frame for each row, but updates an expanding frame in constant time. The grid is therefore
split into blocks as wide as the window (van Herk 1992; Gil and Werman 1993). A row's window is then the head (prefix)
of its own block, up to the row, plus the tail (suffix) of the previous block, and both are expanding frames. Values
are never subtracted from a running total, so a spike leaves no floating-point error once it exits the window.
"""

from pyspark.sql import DataFrame

from peakcast.operators.grid import OFFSET, SLOT, chunk_partition_clause
from peakcast.spec import FeatureSpec


class TrailingWindow:
    """Rolling aggregates over the last ``width`` slots of a chunked grid, including the current row.

    The methods return SQL expressions that are valid on the result of a later call to ``attach``. Any number of
    expressions costs two sorts and three window operators in total::

        trailing = TrailingWindow(spec, 720)
        peak = trailing.max("flux")
        trailing.attach(grid_df).selectExpr(peak)

    Passing ``ahead`` shifts the window forward by that many slots.
    """

    def __init__(self, spec: FeatureSpec, width: int) -> None:
        self.width = width
        self._spec = spec
        self._partials: dict[str, str] = {}
        self._shifts: dict[str, str] = {}

    def earlier(self, column: str, steps: int) -> str:
        """Lag a column by ``steps`` slots, or lead it if ``steps`` is negative. Null outside the series' bounds."""
        if not steps:
            return column
        shift_func = "lag" if steps > 0 else "lead"
        name = f"_{shift_func}_{abs(steps)}{column}"
        self._shifts[name] = f"{shift_func}({column}, {abs(steps)})"
        return name

    def count(self, column: str, ahead: int = 0) -> str:
        """Count the non-null values. The result is null only if ``ahead`` points past the end of the series."""
        head, tail = self._halves("count", column, ahead)
        return f"({head} + zeroifnull({tail}))"

    def max(self, column: str, ahead: int = 0) -> str:
        head, tail = self._halves("max", column, ahead)
        return f"greatest({head}, {tail})"

    def sum(self, column: str) -> str:
        return _null_safe_sum(*self._halves("sum", column))

    def mean(self, column: str) -> str:
        return f"try_divide({self.sum(column)}, {self.count(column)})"

    def stddev(self, column: str) -> str:
        """Compute the sample standard deviation, merging head and tail as in Chan, Golub and LeVeque (1983)."""
        head_count, tail_count = self._halves("count", column)
        head_sum, tail_sum = self._halves("sum", column)
        head_variance, tail_variance = self._halves("var_pop", column)
        count = self.count(column)
        mean_diff = f"(try_divide({head_sum}, {head_count}) - try_divide({tail_sum}, {tail_count}))"
        correction = f"try_divide({mean_diff} * {mean_diff} * {head_count} * {tail_count}, {count})"
        sum_of_squares = _null_safe_sum(
            f"{head_variance} * {head_count}",
            f"{tail_variance} * {tail_count}",
            correction,
        )
        return f"if({count} > 1, sqrt({sum_of_squares} / ({count} - 1)), NULL)"

    def attach(self, grid_df: DataFrame) -> DataFrame:
        """Add the helper columns required by the expressions built so far."""
        block_partition = f"{chunk_partition_clause(self._spec)}, _block"
        tail_window = f"{block_partition} ORDER BY {SLOT} DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
        head_window = f"{block_partition} ORDER BY {SLOT} ROWS UNBOUNDED PRECEDING"
        # Ordering by block first gives the same row order, but lets Spark skip a redundant sort.
        chunk_window = f"{chunk_partition_clause(self._spec)} ORDER BY _block, {SLOT}"
        partials = self._partials.items()
        return (
            grid_df.selectExpr("*", f"{OFFSET} DIV {self.width} AS _block")
            .selectExpr(
                "*",
                *(
                    f"{partial} OVER ({tail_window}) AS _tail_{name}"
                    for name, partial in partials
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{partial} OVER ({head_window}) AS _head_{name}"
                    for name, partial in partials
                ),
            )
            .selectExpr(
                "*",
                *(
                    f"{shift} OVER ({chunk_window}) AS {name}"
                    for name, shift in self._shifts.items()
                ),
            )
        )

    def _halves(self, agg_func: str, column: str, ahead: int = 0) -> tuple[str, str]:
        name = f"{agg_func}{column}"
        self._partials[name] = f"{agg_func}({column})"
        return self.earlier(f"_head_{name}", -ahead), self.earlier(
            f"_tail_{name}", self.width - ahead
        )


class FinalWindow:
    """Equivalent of ``TrailingWindow`` for only the last row of each chunk, computed as aggregates over the chunk."""

    def __init__(self, spec: FeatureSpec, width: int) -> None:
        self._spec = spec
        self._in_window = f"FILTER (WHERE _age < {width})"

    def earlier(self, column: str, steps: int) -> str:
        return f"max({column}) FILTER (WHERE _age = {steps})"

    def count(self, column: str) -> str:
        return f"count({column}) {self._in_window}"

    def max(self, column: str) -> str:
        return f"max({column}) {self._in_window}"

    def sum(self, column: str) -> str:
        return f"sum({column}) {self._in_window}"

    def mean(self, column: str) -> str:
        return f"avg({column}) {self._in_window}"

    def stddev(self, column: str) -> str:
        return f"stddev_samp({column}) {self._in_window}"

    def attach(self, grid_df: DataFrame) -> DataFrame:
        return grid_df.selectExpr(
            "*",
            f"max({SLOT}) OVER ({chunk_partition_clause(self._spec)}) - {SLOT} AS _age",
        )


def _null_safe_sum(*terms: str) -> str:
    return f"({' + '.join(f'zeroifnull({term})' for term in terms)})"
