"""Risk signals used by model features and the alert rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# First and last hours of the night, both inclusive.
NIGHT_FROM, NIGHT_UNTIL = 22, 5

# Amount buckets in ascending order, and the boundaries between them in dollars.
AMOUNT_BUCKETS = ("Low", "Medium", "High", "Very High")
BUCKET_EDGES = (100, 500, 2000)

# (absolute latitude threshold in degrees, risk score) pairs, and the score for lower latitudes.
LATITUDE_RISKS = ((60, 2.0), (40, 1.0))
BASE_LATITUDE_RISK = 0.5

# The alert rule flags any amount above the limit, and every payment in these categories.
RULE_AMOUNT_LIMIT = 3000
RULE_CATEGORIES = ("electronics", "travel")


def is_night(hour: Column) -> Column:
    """Check whether an hour of the day falls at night; null if the hour is null."""
    return (hour >= NIGHT_FROM) | (hour <= NIGHT_UNTIL)


def is_weekend(timestamp: Column) -> Column:
    """Check whether a timestamp falls on Saturday or Sunday; null if the timestamp is null."""
    return F.weekday(timestamp) >= 5


def amount_bucket_index(amount: Column) -> Column:
    """Return the amount's bucket index in ``AMOUNT_BUCKETS``; null if the amount is null."""
    return sum((amount >= edge).cast("int") for edge in BUCKET_EDGES)


def amount_bucket(amount: Column) -> Column:
    """Return the amount's bucket label; null if the amount is null."""
    return F.get(F.lit(list(AMOUNT_BUCKETS)), amount_bucket_index(amount))


def geo_risk(latitude: Column) -> Column:
    """Return a risk score that increases with absolute latitude; nulls get the base score."""
    tier_scores = (
        F.when(F.abs(latitude) > threshold, risk) for threshold, risk in LATITUDE_RISKS
    )
    return F.coalesce(*tier_scores, F.lit(BASE_LATITUDE_RISK))


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Compute the great-circle distance between two points; null if any coordinate is null.

    Uses the angle between the two unit vectors, which stays accurate for antipodal points, where
    the haversine formula can take the square root of a negative number.
    """
    phi_a, phi_b, lambda_a, lambda_b = (
        F.radians(degrees % 360) for degrees in (lat_a, lat_b, lon_a, lon_b)
    )
    delta_lambda = lambda_b - lambda_a
    east = F.cos(phi_b) * F.sin(delta_lambda)
    north = F.cos(phi_a) * F.sin(phi_b) - F.sin(phi_a) * F.cos(phi_b) * F.cos(
        delta_lambda
    )
    cos_angle = F.sin(phi_a) * F.sin(phi_b) + F.cos(phi_a) * F.cos(phi_b) * F.cos(
        delta_lambda
    )
    return EARTH_RADIUS_KM * F.atan2(F.sqrt(east * east + north * north), cos_angle)


def triggers_alert_rule(amount: Column, merchant_category: Column) -> Column:
    """Check whether a payment triggers the alert rule, treating null conditions as false."""
    is_triggered = (amount > RULE_AMOUNT_LIMIT) | merchant_category.isin(
        *RULE_CATEGORIES
    )
    return F.coalesce(is_triggered, F.lit(False))
