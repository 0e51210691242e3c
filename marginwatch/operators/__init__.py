"""General table operators that the margin jobs are composed of."""

from marginwatch.operators.asof import asof_join, asof_nearest
from marginwatch.operators.dedup import first_by, last_by, top_k
from marginwatch.operators.regression import fit_lines, line_moments, lines_from_moments, merge_moments, running_lines
from marginwatch.operators.rolling import add_rolling_vol, log_return
from marginwatch.operators.merge import latest_by

__all__ = [
    "add_rolling_vol",
    "asof_join",
    "asof_nearest",
    "first_by",
    "fit_lines",
    "last_by",
    "latest_by",
    "line_moments",
    "lines_from_moments",
    "log_return",
    "merge_moments",
    "running_lines",
    "top_k",
]
