"""Per-run configuration."""

from dataclasses import dataclass, field
from datetime import datetime, timedelta


@dataclass(frozen=True)
class Config:
    """The scope and reference time of a run.

    Attributes:
        site: Location id of the site whose kits are evaluated. ``None`` evaluates every site independently.
        as_of: Reference time of the run, as a timezone-naive datetime.
        look_back: Window before ``as_of`` in which an open transfer still counts as in transit.
        excluded_prefix: Kit numbers with this prefix are not assigned a status.
        assembly_bin: Label of the bins in which new kits are built.
    """

    site: int | None = 370
    as_of: datetime = field(default_factory=datetime.now)
    look_back: timedelta = timedelta(days=14)
    excluded_prefix: str = "ZPB"
    assembly_bin: str = "New Kit Assembly-0-0"

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is not None:
            raise ValueError(
                "as_of must not carry a time zone, because warehouse times have none"
            )

    @property
    def transfer_cutoff(self) -> datetime:
        """Start of the look-back window. Transfers created at or before this time are ignored."""
        return self.as_of - self.look_back
