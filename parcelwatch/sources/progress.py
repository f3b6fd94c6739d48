"""High-water marks for the change feed. Each is stored with its result version, which keeps the two consistent."""

from dataclasses import dataclass, field
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from parcelwatch.functions.times import timestamp_literal
from parcelwatch.sources.versioned import VersionedTable


@dataclass(frozen=True, order=True)
class HighWater:
    """The latest ``received_at`` processed, and a checksum of the changes received at exactly that timestamp."""

    moment: datetime = datetime.min
    checksum: int | None = field(default=None, compare=False)

    @classmethod
    def noted(cls, table: VersionedTable, version: int) -> "HighWater":
        meta = table.note(version)
        return (
            cls(datetime.fromisoformat(meta["high_water"]), meta["checksum"])
            if "high_water" in meta
            else cls()
        )

    def note(self) -> dict:
        return (
            {"high_water": self.moment.isoformat(), "checksum": self.checksum}
            if self.moment > datetime.min
            else {}
        )

    def unread(self, feed: DataFrame) -> DataFrame:
        """Return the changes after this mark, plus those at the mark if the checksum is missing or does not match."""
        received_at = F.col("received_at")
        cutoff = timestamp_literal(self.moment)
        checksum_matches = self.checksum is not None and self.checksum == _checksum(
            feed, self.moment
        )
        return feed.filter(
            received_at > cutoff if checksum_matches else received_at >= cutoff
        )

    def after_reading(self, changes: DataFrame) -> "HighWater":
        (latest_ts,) = changes.agg(F.max("received_at")).first()
        return (
            HighWater(latest_ts, _checksum(changes, latest_ts))
            if latest_ts and latest_ts >= self.moment
            else self
        )


def _checksum(changes: DataFrame, ts: datetime) -> int | None:
    return (
        changes.filter(F.col("received_at") == timestamp_literal(ts))
        .agg(F.sum(F.hash("change_id")))
        .first()[0]
    )
