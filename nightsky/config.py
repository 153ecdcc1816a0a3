"""Settings shared by every job.

The defaults are the scoring rule as this library defines it.  They live in one frozen
object so that a what-if run (another weight, gate or band) is a new
``Settings`` value rather than an edited constant.
"""

from __future__ import annotations

from dataclasses import dataclass, replace


@dataclass(frozen=True)
class SiteRule:
    """A label containing ``needle`` maps to the canonical site ``name``."""

    needle: str
    name: str


@dataclass(frozen=True)
class Settings:
    # Civil time zone of the observing sites; every local time is a wall time here.
    time_zone: str = "America/Asuncion"
    # Ordered site rules: the first needle found in the cleaned label wins.
    site_rules: tuple[SiteRule, ...] = (
        SiteRule("muci", "planetario san cosmos muci"),
        SiteRule("mbaracayu", "reserva natural mbaracayu"),
        SiteRule("san cosme", "planetario san cosme y damian"),
    )
    # Width of the forecast bucket in hours (forecasts come every 3 hours).
    bucket_hours: int = 3
    # Body ids with special roles.
    earth: str = "earth"
    moon: str = "moon"
    sun: str = "sun"
    # Score weights: altitude, visibility, cloud.
    w_altitude: float = 0.3
    w_visibility: float = 0.3
    w_cloud: float = 0.4
    # Gates: altitude below, cloud above, or Sun above these force a zero score.
    min_altitude: float = 10.0
    max_cloud: float = 80.0
    max_sun: float = -12.0
    # Category bands, best first; a score strictly above a band gets its label.
    bands: tuple[tuple[float, str], ...] = (
        (75.0, "Excelente"),
        (50.0, "Bueno"),
        (25.0, "Pobre"),
    )
    default_category: str = "No Recomendado"
    # Threshold of the run's high-score count.
    high_score_threshold: float = 75.0

    @property
    def categories(self) -> tuple[str, ...]:
        return tuple(label for _, label in self.bands) + (self.default_category,)

    def with_overrides(self, **changes) -> "Settings":
        return replace(self, **changes)


DEFAULTS = Settings()

# Declared top-level fields of the landed JSON lines of each feed.
FEEDS = ("forecast", "celestial_bodies")

# Relation names used in quality reports.
WEATHER_RELATION = "stg_weather"
POSITIONS_RELATION = "stg_celestial_bodies"
MART_RELATION = "obt_observation_windows"
