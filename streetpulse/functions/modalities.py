"""The model's travel modes and the raw sensor names that map onto them."""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

ALL = "all"

# The four model modalities, in output column order.
MODALITIES = ("bg_density", "bike_density", "mot_density", "pedestrian_density")
MOVING = ("bike_density", "mot_density", "pedestrian_density")

# Largest possible density of each modality, in people per metre.
MAX_DENSITY = {
    "bg_density": 1.0,
    "bike_density": 2.0,
    "pedestrian_density": 2.0,
    "mot_density": 0.556,
}

# Speed assumed for a reading without one, in m/s (background and 'all' have none).
FALLBACK_SPEED = {
    "bike_density": 4.17,
    "pedestrian_density": 1.39,
    "mot_density": 8.33,
}

# Raw sensor mode names of each modality; matching is exact and case-sensitive.
RAW_ALIASES = {
    "bike_density": ("bike", "velo_od"),
    "pedestrian_density": ("pedestrian", "walk"),
    "mot_density": ("car", "truck", "publicTransport", "lorry", "heavy",
                    "public_transport", "motorized", "bus", "van"),
}

# Vehicle types of the manual tallies and the modality each one adds to.
TALLY_TYPES = ("car", "pedestrian", "bike", "truck", "publicTransport")
TALLY_MODALITY = {
    "car": "mot_density",
    "truck": "mot_density",
    "publicTransport": "mot_density",
    "bike": "bike_density",
    "pedestrian": "pedestrian_density",
}


def _map_literal(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def modality_of(raw: Column) -> Column:
    """Model modality of a raw mode name; null or unknown names give 'all'."""
    lookup = {alias: modality for modality, aliases in RAW_ALIASES.items() for alias in aliases}
    return F.coalesce(F.try_element_at(_map_literal(lookup), raw), F.lit(ALL))


def is_known_raw(raw: Column) -> Column:
    """True when a non-null raw name is in the alias list."""
    names = [alias for aliases in RAW_ALIASES.values() for alias in aliases]
    return raw.isin(names)


def max_density_of(modality: Column) -> Column:
    return F.try_element_at(_map_literal(MAX_DENSITY), modality)


def fallback_speed_of(modality: Column) -> Column:
    return F.try_element_at(_map_literal(FALLBACK_SPEED), modality)


def modality_set(modality: Column) -> Column:
    """The modalities a count of this modality covers: all four for 'all'."""
    return F.when(modality == F.lit(ALL), F.array(*[F.lit(m) for m in MODALITIES])) \
        .otherwise(F.array(modality))


def tally_modality_of(vehicle_type: Column) -> Column:
    """Model modality of a tally vehicle type; unmapped types keep their name."""
    return F.coalesce(F.try_element_at(_map_literal(TALLY_MODALITY), vehicle_type), vehicle_type)
