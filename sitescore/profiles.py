"""City profiles and the constants the scoring and reports depend on.

The two cities run the same operators; they differ only in which columns
key a rack, which category labels count as larceny, robbery and vehicle
theft, and which incidents are recent enough to count.
"""

from __future__ import annotations

from dataclasses import dataclass

# Search geometry: a rack's counting box reaches 0.1 mile each way, using
# 69 miles per degree of latitude; distances use an earth radius of 3956
# miles; recommendations look 0.25 mile around a request and return 5 racks.
BOX_MILES = 0.1
MILES_PER_DEGREE = 69.0
EARTH_RADIUS_MILES = 3956.0
SEARCH_MILES = 0.25
TOP_K = 5

# SF reports give local time.
SF_TIME_ZONE = "America/Los_Angeles"

NO_RACK_MESSAGE = "No nearby bike racks found."

# SF crime descriptions of bicycle thefts, used by the bicycle reports.
BIKE_THEFT_DESCRIPTIONS = ("GRAND THEFT BICYCLE", "PETTY THEFT BICYCLE")

# SF crime descriptions of offenses against vehicles, used by the auto reports.
AUTO_OFFENSE_DESCRIPTIONS = (
    "GRAND THEFT FROM LOCKED AUTO",
    "PETTY THEFT FROM LOCKED AUTO",
    "GRAND THEFT FROM UNLOCKED AUTO",
    "PETTY THEFT FROM UNLOCKED AUTO",
    "STOLEN AUTOMOBILE",
    "STOLEN TRUCK",
    "MALICIOUS MISCHIEF, VANDALISM OF VEHICLES",
)

# The ten SF police districts that get a per-district date report.
SF_DISTRICTS = (
    "SOUTHERN",
    "MISSION",
    "CENTRAL",
    "NORTHERN",
    "PARK",
    "RICHMOND",
    "TARAVAL",
    "TENDERLOIN",
    "INGLESIDE",
    "BAYVIEW",
)


@dataclass(frozen=True)
class CityProfile:
    """What distinguishes one city's counting and scoring from another's.

    key: columns that identify a rack in counts and scores.
    larceny, robbery, vehicle: the exact category labels counted.
    after_date / after_year: incidents count only when strictly later.
    computed_edges: incidents are compared with a box's computed edges, not by
    their distance from the rack.
    """

    name: str
    key: tuple[str, ...]
    larceny: str
    robbery: str
    vehicle: str
    after_date: str | None = None
    after_year: int | None = None
    computed_edges: bool = False

    @property
    def categories(self) -> tuple[str, str, str]:
        return (self.larceny, self.robbery, self.vehicle)


SF = CityProfile(
    name="sf",
    key=("address", "name"),
    larceny="LARCENY/THEFT",
    robbery="ROBBERY",
    vehicle="VEHICLE THEFT",
    after_date="2013-01-01",
    computed_edges=True,
)

CHI = CityProfile(
    name="chi",
    key=("site_id", "address"),
    larceny="THEFT",
    robbery="ROBBERY",
    vehicle="MOTOR VEHICLE THEFT",
    after_year=2013,
)

# Offenses against parked cars, counted around points as the three kinds of crime are around racks.
CAR_OFFENSES = CityProfile(
    name="sf_cars",
    key=("lat", "lon"),
    larceny="stolen",
    robbery="broken_into",
    vehicle="vandalized",
    after_date="2013-01-01",
    computed_edges=True,
)

METRICS = ("larceny", "robbery", "vehicle")
RANK_COLUMNS = {"larceny": "larc_rank", "robbery": "robb_rank", "vehicle": "veh_rank"}
