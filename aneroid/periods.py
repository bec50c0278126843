"""Calendar periods used to partition and overwrite observations."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Period:
    """A calendar year or a single month."""

    year: int
    month: int | None = None

    def __post_init__(self) -> None:
        if not 0 <= self.year <= 9999:
            raise ValueError(f"year must have at most four digits, not {self.year}")
        if self.month is not None and not 1 <= self.month <= 12:
            raise ValueError(f"month must be 1 to 12, not {self.month}")

    @classmethod
    def parse(cls, text: str) -> "Period":
        """Parse a period string such as `2024` or `2024-09`."""
        year, separator, month = text.partition("-")
        return cls(int(year), int(month) if separator else None)

    def __str__(self) -> str:
        return (
            f"{self.year:04d}"
            if self.month is None
            else f"{self.year:04d}-{self.month:02d}"
        )

    @property
    def months(self) -> list[int]:
        """The period's months as integers like 202409, the partition values of monthly tables."""
        return [
            self.year * 100 + month
            for month in ([self.month] if self.month else range(1, 13))
        ]

    @property
    def start(self) -> str:
        """The inclusive start of the period, as a SQL timestamp string."""
        return f"{self.year:04d}-{self.month or 1:02d}-01 00:00:00"

    @property
    def end(self) -> str:
        """The exclusive end of the period, as a SQL timestamp string."""
        year_offset, month = divmod(self.month or 12, 12)
        return f"{self.year + year_offset:04d}-{month + 1:02d}-01 00:00:00"

    @property
    def previous(self) -> "Period":
        """The preceding period of the same granularity."""
        if self.month is None:
            return Period(self.year - 1)
        return (
            Period(self.year - 1, 12)
            if self.month == 1
            else Period(self.year, self.month - 1)
        )
