"""Business parameters passed to every job, so that none relies on the system clock or global state."""

from dataclasses import dataclass
from datetime import date

# Valid codes for the loyalty programme. Tiers are ordered from highest to lowest.
TIERS = ("PLT", "GLD", "SLV")
COUNTRIES = ("USA", "AUS", "IND")
COMPLETED, PENDING, CANCELLED = STATUSES = ("COMPLETED", "PENDING", "CANCELLED")

WARNINGS = ("invalid_country", "unreadable_date")


@dataclass(frozen=True)
class Policy:
    """Validation settings and the as-of date used to compute age and staleness.

    The checks in ``WARNINGS`` flag a member row without rejecting it. Add a check to
    ``enforced_warnings`` to reject rows that fail it.
    """

    as_of: date
    tiers: tuple[str, ...] = TIERS
    countries: tuple[str, ...] = COUNTRIES
    statuses: tuple[str, ...] = STATUSES
    stale_after_days: int = 90
    enforced_warnings: tuple[str, ...] = ()

    def __post_init__(self) -> None:
        for field_name in ("tiers", "countries", "statuses", "enforced_warnings"):
            object.__setattr__(self, field_name, tuple(getattr(self, field_name)))
        unknown = sorted(set(self.enforced_warnings) - set(WARNINGS))
        if unknown:
            raise ValueError(
                f"cannot enforce {unknown}: the warnings are {list(WARNINGS)}"
            )

    @property
    def batch_id(self) -> str:
        """The default batch ID for deliveries without one: the as-of date formatted as yyyyMMdd."""
        return self.as_of.strftime("%Y%m%d")
