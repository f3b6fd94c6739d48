"""Configuration for a monitor run."""

from dataclasses import dataclass
from datetime import UTC, date, datetime

# Lower-cased country spellings that do not raise the international warning.
DOMESTIC_COUNTRIES = ("us", "united states", "united states of america")

# Lower-cased phrases that mark an address line as a post office box.
PO_BOX_PHRASES = (
    "po box",
    "p.o. box",
    "post office box",
    "pst off box",
    "p.o box",
    "usps box",
)


@dataclass(frozen=True)
class Settings:
    """Parameters that determine which orders a run flags.

    Attributes:
        as_of: Reference time for the whole run. Timezone-aware values are converted to UTC; naive ones are assumed UTC.
        lookback_days: Maximum order age for package updates and unshipped warnings.
        warning_days: Grace period for receiving a tracking number, and maximum order age for failure warnings.
        domestic_countries: Country spellings treated as domestic.
        po_box_phrases: Phrases that identify a post office box.
        in_house_marker: Substring that identifies the seller's own distribution center by name.
        legacy: Reproduce the side effects of a fixed-width database deployment (truncated text, flag descriptions in
            the tag column, one alert per duplicate baseline row), to reconcile results before migrating.
        state_dir: Directory for saved baselines. Until a baseline is saved, runs use the ``order_baseline`` table.
    """

    as_of: datetime
    lookback_days: int = 30
    warning_days: int = 2
    domestic_countries: tuple[str, ...] = DOMESTIC_COUNTRIES
    po_box_phrases: tuple[str, ...] = PO_BOX_PHRASES
    in_house_marker: str = "inhouse"
    legacy: bool = False
    state_dir: str | None = None

    def __post_init__(self) -> None:
        if self.lookback_days < 0 or self.warning_days < 0:
            raise ValueError("lookback_days and warning_days must not be negative")
        object.__setattr__(self, "as_of", to_naive_utc(self.as_of))

    @property
    def run_day(self) -> date:
        return self.as_of.date()


def to_naive_utc(dt: datetime) -> datetime:
    """Convert a datetime to naive UTC, the timestamp representation used by every table."""
    return dt.astimezone(UTC).replace(tzinfo=None) if dt.tzinfo else dt


# A fixed timestamp keeps calls with default settings deterministic. Scheduled runs and the CLI pass their own.
DEFAULT_AS_OF = datetime(2024, 2, 14, 12)
DEFAULT_SETTINGS = Settings(as_of=DEFAULT_AS_OF)
