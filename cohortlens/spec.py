"""Parameters of an attribution run."""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class AttributionSpec:
    """Thresholds and modes of the reason search.

    The numeric defaults are the values the weekly job has always used:

    - ``js_gate``: a parent split is searched only when its summed divergence
      exceeds this value.
    - ``mix_direct`` / ``mix_reserve``: a mix (share-change) contribution above
      ``mix_direct`` is a direct reason; one above ``mix_reserve`` may enter the
      reserve.
    - ``rate_direct`` / ``rate_reserve``: the same bars for rate contributions.
    - ``min_support``: history users a cell needs before its own history rate
      is trusted; below it the parent's history rate is used.
    - ``max_windows``: history windows compare against 1..max_windows cohorts.
    - ``reserve_size``: how many reserve reasons may be added, and the number of
      direct reasons below which the reserve is consulted.
    - ``depth``: deepest path level searched per lesson type.
    - ``root_fallback``: ``'zero'`` (first-level cells without support get a
      history rate of 0) or ``'overall'`` (they get the window's overall rate).
    - ``strict_pareto``: when true the reserve is filled only while the running
      contribution stays below the direct bar.
    - ``history_mode``: ``'end'`` (windows end just before the newest cohort) or
      ``'start'`` (windows start at ``history_start``).
    """

    js_gate: float = 0.4295
    mix_reserve: float = 1.3
    mix_direct: float = 2.68
    rate_reserve: float = 0.3
    rate_direct: float = 0.6
    min_support: int = 30
    max_windows: int = 8
    reserve_size: int = 3
    depth: dict = field(default_factory=lambda: {"exp": 5, "train": 6})
    root_fallback: str = "zero"
    strict_pareto: bool = False
    history_mode: str = "end"
    history_start: str | None = None

    def __post_init__(self):
        if self.root_fallback not in ("zero", "overall"):
            raise ValueError(f"unknown root_fallback {self.root_fallback!r}")
        if self.history_mode not in ("end", "start"):
            raise ValueError(f"unknown history mode {self.history_mode!r}")
        if self.history_mode == "start" and not self.history_start:
            raise ValueError("history mode 'start' needs history_start")

    @property
    def max_depth(self) -> int:
        return max(self.depth.values()) if self.depth else 0
