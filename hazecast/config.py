"""Job configuration. The defaults target PM2.5 in the San Francisco Bay Area."""

from dataclasses import dataclass
from datetime import date, timedelta


@dataclass(frozen=True)
class BoundingBox:
    """A geographic bounding box in degrees, with inclusive bounds."""

    west: float
    south: float
    east: float
    north: float

    def __post_init__(self) -> None:
        if self.west > self.east or self.south > self.north:
            raise ValueError(
                f"the box must run west to east and south to north: {self}"
            )


@dataclass(frozen=True)
class Rules:
    """Data quality rules for stations, readings and weather matches."""

    box: BoundingBox = BoundingBox(
        west=-122.6445, south=37.1897, east=-121.5871, north=38.2033
    )
    # Pollutant name in the readings and its id in the station catalog.
    parameter: str = "pm25"
    parameter_id: int = 2
    # The region's time zone and valid UTC offsets.
    zone: str = "America/Los_Angeles"
    utc_offsets: tuple[str, ...] = ("-08:00", "-07:00")
    # Coordinate signs for the region's hemisphere. These override the signs sensors report.
    lat_sign: int = 1
    lon_sign: int = -1
    # Readings are clamped to this range. Missing values are set to the lower bound.
    min_value: float = 0.0
    max_value: float = 100.0
    # Exclusive bounds on history length and weather cell distance for training stations.
    min_history_hours: int = 1000
    max_cell_miles: float = 3.0
    # Stations with no grid cell within this radius get no weather data.
    cell_search_miles: float = 10.0
    training_months: int = 12
    # Lookback window for filling gaps in a forecast's hourly inputs.
    history_hours: int = 48


DEFAULT_RULES = Rules()


@dataclass(frozen=True)
class Months:
    """An inclusive range of calendar months, indexed as ``12 * year + month - 1``."""

    first: int
    last: int

    @classmethod
    def before(cls, as_of: date, count: int) -> "Months":
        """Return the last ``count`` complete months before ``as_of``."""
        current_month = 12 * as_of.year + as_of.month - 1
        return cls(current_month - count, current_month - 1)

    @property
    def date_from(self) -> date:
        return month_start(self.first)

    @property
    def date_to(self) -> date:
        return month_start(self.last + 1) - timedelta(days=1)


def month_start(month_index: int) -> date:
    """Return the first day of the month for a month index as defined by `Months`."""
    year, month = divmod(month_index, 12)
    return date(year, month + 1, 1)
