"""Rules that normalise every feed to common severity levels and scores."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from perilgrid.functions.numbers import clip_upper
from perilgrid.functions.text import map_label

LEVELS = ("low", "medium", "high", "critical")
SEVERE_LEVELS = ("high", "critical")
MAX_SCORE = 100

# Earthquakes: the minimum magnitude for each level, and the score per unit of magnitude.
MEDIUM_MAGNITUDE = 4.5
HIGH_MAGNITUDE = 6.0
CRITICAL_MAGNITUDE = 7.0
SCORE_PER_MAGNITUDE = 14.3

# Earthquakes: magnitudes outside this range are source data errors.
PLAUSIBLE_MAGNITUDE_RANGE = (-2, 10)

# Earthquakes: depth band upper bounds, and each band's felt radius per unit of magnitude.
SHALLOW_DEPTH_KM, INTERMEDIATE_DEPTH_KM = 70, 300
SHALLOW_REACH_KM = 15
INTERMEDIATE_REACH_KM = 8
DEEP_REACH_KM = 3

# Disaster alerts: the score for each colour, in ascending order, and the default for other values.
ALERT_SCORES = {"Green": 20.0, "Orange": 60.0, "Red": 90.0}
UNKNOWN_ALERT_SCORE = 5.0

# Fires: the radiative power in MW above which a high-confidence detection is critical.
CRITICAL_FIRE_POWER = 100

# Air quality: the exclusive PM2.5 lower bound for each level, and the value per score point.
PM25 = "pm25"
MEDIUM_PM25 = 50
HIGH_PM25 = 150
CRITICAL_PM25 = 250
AIR_VALUE_PER_SCORE = 3


def is_severe() -> Column:
    """Check whether the severity level is high or critical. Alert colours do not match."""
    return F.col("severity_level").isin(*SEVERE_LEVELS)


def _classify_severity(critical: Column, high: Column, medium: Column) -> Column:
    return (
        F.when(critical, "critical")
        .when(high, "high")
        .when(medium, "medium")
        .otherwise("low")
    )


def quake_level(magnitude: Column) -> Column:
    """Classify an earthquake's severity by magnitude; null maps to low."""
    return _classify_severity(
        magnitude >= CRITICAL_MAGNITUDE,
        magnitude >= HIGH_MAGNITUDE,
        magnitude >= MEDIUM_MAGNITUDE,
    )


def quake_score(magnitude: Column) -> Column:
    """Score an earthquake by magnitude, reaching ``MAX_SCORE`` at magnitude 7."""
    return clip_upper(magnitude * SCORE_PER_MAGNITUDE, MAX_SCORE)


def quake_radius_km(magnitude: Column, depth_km: Column) -> Column:
    """Estimate an earthquake's felt radius; a null depth is treated as deep."""
    return magnitude * (
        F.when(depth_km < SHALLOW_DEPTH_KM, SHALLOW_REACH_KM)
        .when(depth_km < INTERMEDIATE_DEPTH_KM, INTERMEDIATE_REACH_KM)
        .otherwise(DEEP_REACH_KM)
    )


def alert_score(colour: Column) -> Column:
    """Score a disaster alert by an exact, case-sensitive match on its colour."""
    return map_label(colour, ALERT_SCORES, UNKNOWN_ALERT_SCORE)


def fire_level(confidence: Column, power: Column) -> Column:
    """Classify a fire detection's severity; low unless confidence is ``high`` or ``nominal``."""
    is_high = confidence == "high"
    return _classify_severity(
        is_high & (power > CRITICAL_FIRE_POWER), is_high, confidence == "nominal"
    )


def fire_score(power: Column) -> Column:
    """Score a fire detection as its radiative power in MW, capped at ``MAX_SCORE``."""
    return clip_upper(power, MAX_SCORE)


def pm25_level(value: Column) -> Column:
    """Classify the severity of a PM2.5 value; null maps to low."""
    return _classify_severity(
        value > CRITICAL_PM25, value > HIGH_PM25, value > MEDIUM_PM25
    )


def air_level(parameter: Column, value: Column) -> Column:
    """Classify an air quality reading's severity; pollutants other than PM2.5 are always low."""
    return F.when(parameter == PM25, pm25_level(value)).otherwise("low")


def air_score(value: Column) -> Column:
    """Score an air quality reading, regardless of pollutant or unit."""
    return clip_upper(value / AIR_VALUE_PER_SCORE, MAX_SCORE)
