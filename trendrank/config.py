"""Settings that change results, as frozen dataclasses with the collector's and scorer's defaults."""

from __future__ import annotations

from dataclasses import dataclass, field
from decimal import Decimal

# The seven engagement counters, in wire order.
COUNTERS = ("view", "like", "coin", "favorite", "danmaku", "reply", "share")

# Scoring weights per counter delta (exact decimals, so the weighted sum is exact).
DEFAULT_WEIGHTS = {
    "view": Decimal("0.05"),
    "like": Decimal("1.0"),
    "coin": Decimal("1.2"),
    "favorite": Decimal("1.0"),
    "danmaku": Decimal("1.1"),
    "reply": Decimal("1.3"),
    "share": Decimal("1.4"),
}

# Top-level item fields that may stand in for a missing counter, in priority order.
COUNTER_ALIASES = {
    "view": ("view", "play", "plays"),
    "like": ("like", "likes"),
    "coin": ("coin", "coins"),
    "favorite": ("favorite", "favorites", "fav"),
    "danmaku": ("danmaku", "danmu"),
    "reply": ("reply", "replies", "comment", "comments"),
    "share": ("share", "shares"),
}

# Category value of round-marker control rows, and the marker name they carry.
MARKER_CATEGORY = "__MARKER__"
MARKER_NAME = "ROUND_END"

# Title given to items with a missing, null or empty title ("untitled").
DEFAULT_TITLE = "无题"

# The collector's wire zone for publication wall-clock text.
WIRE_ZONE = "+08:00"

# Topic name used when landing messages.
DEFAULT_TOPIC = "video-snapshots"


@dataclass(frozen=True)
class ScoringSettings:
    """How counter gains become trend scores."""

    weights: dict = field(default_factory=lambda: dict(DEFAULT_WEIGHTS))
    decay_base: float = 2.71828
    decay_lambda: float = 0.05
    retention_hours: int = 24
    top_n: int = 3
    marker_category: str = MARKER_CATEGORY
    # Decay only from collection times written exactly as "YYYY-MM-DD HH:MM:SS" (a "T"
    # separator allowed); any other form counts as collected at scoring time (factor 1).
    strict_time: bool = False


@dataclass(frozen=True)
class CollectorSettings:
    """How listing responses become snapshots. Defaults are the deployed settings."""

    limit: int = 60
    stat_details: bool = False
    view_details: bool = False
    detail_budget: int = 20
    detail_ttl_seconds: int = 600
    alias_fallback: bool = True
    drop_zero: bool = False
    dedup: bool = False
    parse_suffixes: bool = True


# The collector's own code defaults: both detail lookups on and zero rows dropped.
CODE_DEFAULT_COLLECTOR = CollectorSettings(stat_details=True, view_details=True, drop_zero=True)


@dataclass(frozen=True)
class SkewSettings:
    """When a key is hot enough to be split, and into how many time slices.

    A key with more than ``hot_rows`` rows is cut into slices of about ``slice_rows``
    rows by time, so no single task holds a whole hot video. At most ``max_hot_keys``
    keys are split, which bounds the broadcast list of hot keys; keys past that bound
    are processed unsplit and stay correct.
    """

    hot_rows: int = 2_000_000
    slice_rows: int = 500_000
    max_hot_keys: int = 20_000


DEFAULT_SCORING = ScoringSettings()
DEFAULT_COLLECTOR = CollectorSettings()
DEFAULT_SKEW = SkewSettings()
