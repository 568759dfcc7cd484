"""Geographic distances and truck travel time estimates."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cratemart.functions.columns import ColumnOrName, as_column
from cratemart.functions.text import recode

EARTH_RADIUS_KM = 6371.0

# Road distance is 1.3 to 1.6 times the straight-line distance. Planning uses the midpoint, with a
# minimum of 5 km per trip.
DETOUR_FACTOR = 1.45
MIN_TRIP_KM = 5.0

# Regions with urban traffic, and average speed in km/h by road type.
URBAN_REGIONS = ("Orvelia", "Tesmara")
ROAD_SPEEDS = {
    "Urbana Densa": 20,
    "Urbana Estándar": 30,
    "Interurbana Regular": 50,
    "Autopista": 70,
}


def is_valid_coordinate(latitude: ColumnOrName, longitude: ColumnOrName) -> Column:
    """Check whether latitude and longitude are within their valid ranges."""
    return as_column(latitude).between(-90, 90) & as_column(longitude).between(
        -180, 180
    )


def great_circle_km(
    from_latitude: ColumnOrName,
    from_longitude: ColumnOrName,
    to_latitude: ColumnOrName,
    to_longitude: ColumnOrName,
) -> Column:
    """Return the haversine distance on a spherical Earth, or null if any coordinate is null."""
    sin_half_dlat = F.sin(
        F.radians(as_column(to_latitude) - as_column(from_latitude)) / 2
    )
    sin_half_dlon = F.sin(
        F.radians(as_column(to_longitude) - as_column(from_longitude)) / 2
    )
    cos_lat_product = F.cos(F.radians(from_latitude)) * F.cos(F.radians(to_latitude))
    haversine = F.abs(sin_half_dlat**2 + cos_lat_product * sin_half_dlon**2)
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )


def road_km(straight_km: ColumnOrName) -> Column:
    """Estimate road distance from straight-line distance, preserving nulls."""
    estimated_km = as_column(straight_km) * DETOUR_FACTOR
    return F.when(estimated_km < MIN_TRIP_KM, MIN_TRIP_KM).otherwise(estimated_km)


def road_type(distance_km: ColumnOrName, region: ColumnOrName) -> Column:
    """Classify a trip's predominant road type by distance and region."""
    km = as_column(distance_km)
    return (
        F.when((km < 25) & as_column(region).isin(*URBAN_REGIONS), "Urbana Densa")
        .when(km < 50, "Urbana Estándar")
        .when(km < 150, "Interurbana Regular")
        .when(km.isNotNull(), "Autopista")
    )


def travel_hours(distance_km: ColumnOrName, road_type_col: ColumnOrName) -> Column:
    """Estimate one-way driving time in hours at the road type's average speed."""
    return as_column(distance_km) / recode(road_type_col, ROAD_SPEEDS)
