"""Fixed settings of the forecasting pipeline.

Opening hours, the four series grains, the backtest calendar, display labels
and the boosted-tree search spaces live here so that every job reads the same
values.  All of them can be overridden by callers; the defaults reproduce the
original single-series pipeline.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Business hours: a call counts when its wall-clock time of day is in
# [OPEN_MINUTE, CLOSE_MINUTE), on every day of the week.
OPEN_MINUTE = 9 * 60
CLOSE_MINUTE = 17 * 60
SLOT_MINUTES = 15
SLOTS_PER_DAY = (CLOSE_MINUTE - OPEN_MINUTE) // SLOT_MINUTES  # 32

PERSONAL_COLUMNS = ("first_name", "last_name", "calling_number")
ANSWERED_VALUES = ("Y", "N")


@dataclass(frozen=True)
class Period:
    """One series grain.

    ``periods_per_day`` is the row offset the day and week lags use.  At 4h and
    8h it is the historical setting of 2 and 1 although those grains have 3 and
    2 open buckets a day, so their "day" and "week" lags land on another day or
    time; ``true_rows_per_day`` is the real count.
    """

    name: str
    minutes: int
    periods_per_day: int
    true_rows_per_day: int
    median_widths: tuple[int, ...]


PERIODS: tuple[Period, ...] = (
    Period("15m", 15, 32, 32, (8, 16, 32)),
    Period("1h", 60, 8, 8, (4, 8)),
    Period("4h", 240, 2, 3, (2, 4)),
    Period("8h", 480, 1, 2, (2, 4)),
)
PERIOD_NAMES = tuple(p.name for p in PERIODS)
PERIOD_BY_NAME = {p.name: p for p in PERIODS}
COARSE_PERIODS = tuple(p for p in PERIODS if p.name != "15m")

# Every rolling-median width any period uses; a period leaves the others null.
ALL_MEDIAN_WIDTHS = (2, 4, 8, 16, 32)

TARGETS = ("volume", "AHT")
TARGET_COLUMNS = {"volume": "volume", "AHT": "aht"}


def check_periods(periods) -> tuple[str, ...]:
    """Validate period names; an empty or missing selection means all four."""
    if not periods:
        return PERIOD_NAMES
    names = tuple(periods)
    unknown = [p for p in names if p not in PERIOD_BY_NAME]
    if unknown:
        raise ValueError(f"unknown period name(s): {unknown}; expected some of {list(PERIOD_NAMES)}")
    return tuple(p for p in PERIOD_NAMES if p in names)


@dataclass(frozen=True)
class SplitCalendar:
    """Half-open backtest ranges: fit < validation_start <= validation < test_start <= test < test_end."""

    test_start: dt.datetime = dt.datetime(2023, 7, 17)
    test_end: dt.datetime = dt.datetime(2023, 7, 24)
    validation_days: int = 14

    @property
    def validation_start(self) -> dt.datetime:
        return self.test_start - dt.timedelta(days=self.validation_days)


DEFAULT_SPLIT = SplitCalendar()

# Display labels of the dashboard.
MODEL_LABELS = {
    "naive": "Naive (lag1)",
    "seasonal": "Seasonal (lag week)",
    "gbt": "Gradient-boosted trees",
}
MODEL_ORDER = ("naive", "seasonal", "gbt")  # also the tie-break order
UNITS = {"volume": "calls", "AHT": "seconds"}
LINE_ACTUAL = "Actual"

# Boosted-tree search spaces of the original pipeline, per target and period.
# Keys are listed in the order their Cartesian product is enumerated (the last
# key varies fastest).
VOLUME_GRID_DEFAULT = {
    "n_estimators": [300, 500],
    "max_depth": [5, 7],
    "learning_rate": [0.03, 0.08],
    "subsample": [0.8, 0.9],
    "colsample_bytree": [0.7, 0.9],
    "min_child_weight": [3],
    "reg_lambda": [1.0, 10.0],
}
VOLUME_GRIDS = {
    "15m": {
        "n_estimators": [500, 800],
        "max_depth": [5, 7],
        "learning_rate": [0.05, 0.08],
        "subsample": [0.8, 1.0],
        "colsample_bytree": [0.7, 0.9],
        "min_child_weight": [1, 3],
        "reg_lambda": [1.0, 5.0],
    },
}
AHT_GRIDS = {
    "15m": {
        "n_estimators": [600, 800],
        "max_depth": [3, 5, 7],
        "learning_rate": [0.01, 0.02],
        "subsample": [0.9, 1.0],
        "colsample_bytree": [0.7, 1.0],
        "min_child_weight": [1, 3],
        "reg_lambda": [1.0, 5.0],
        "reg_alpha": [0.0, 0.5],
        "objective": ["reg:squarederror", "reg:absoluteerror"],
    },
    "1h": {
        "n_estimators": [600, 800],
        "max_depth": [6, 8],
        "learning_rate": [0.01, 0.02],
        "subsample": [0.9, 1.0],
        "colsample_bytree": [0.8],
        "min_child_weight": [1, 2],
        "reg_lambda": [1.0, 5.0],
        "reg_alpha": [0.0, 1.0],
    },
    "4h": {
        "n_estimators": [800, 1000],
        "max_depth": [8, 10],
        "learning_rate": [0.01, 0.02],
        "subsample": [1.0],
        "colsample_bytree": [1.0],
        "min_child_weight": [1],
        "reg_lambda": [1.0, 5.0],
        "reg_alpha": [0.0, 0.5, 1.0],
    },
    "8h": {
        "n_estimators": [600, 800],
        "max_depth": [7, 8],
        "learning_rate": [0.02, 0.03],
        "subsample": [1.0],
        "colsample_bytree": [0.9],
        "min_child_weight": [1],
        "reg_lambda": [0.5, 5.0],
        "reg_alpha": [0.0, 0.5],
    },
}

PARAM_KEYS = (
    "n_estimators", "max_depth", "learning_rate", "subsample", "colsample_bytree",
    "min_child_weight", "reg_lambda", "reg_alpha", "objective",
)

RANDOM_SEED = 42


@dataclass(frozen=True)
class GridChoice:
    """The search spaces of a tuning run: the full ones, but for periods and targets with one of their own."""

    overrides: dict = field(default_factory=dict)

    def grid(self, period: str, target: str) -> dict:
        if (period, target) in self.overrides:
            return self.overrides[(period, target)]
        if target == "volume":
            return VOLUME_GRIDS.get(period, VOLUME_GRID_DEFAULT)
        return AHT_GRIDS[period]

    def has_own_volume_grid(self, period: str) -> bool:
        """Volume at 15m has a grid of its own; other periods may reuse saved parameters."""
        return period in VOLUME_GRIDS
