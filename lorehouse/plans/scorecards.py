"""The starship scorecard: ratios between measures and places among all starships.

Measures are read from the landed text with a plain-number guard (digits with
an optional fraction); anything else is unknown.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import MEASURE, surrogate_key
from ..operators.relational import quarter_name, with_quarters
from .saga_links import SIZES
from .saga_marts import rating

NUMBER = r"\A[0-9]+(\.[0-9]+)?\z"
MEASURES = {
    "crew": "crew", "passengers": "passengers", "length": "length_m", "cargo_capacity": "cargo", "MGLT": "mglt",
    "max_atmosphering_speed": "speed", "cost_in_credits": "cost_in_credits",
}


def starship_scorecard(raw_starships: DataFrame) -> DataFrame:
    """Seats and cargo in relation to crew and length, a score from 0 to 100, and cost and size bands.

    The score is the mean quarter that a ship reaches among all ships in
    speed, range of the hyperdrive (its rating is better the lower it is),
    cargo and seats.
    """
    number = lambda name: F.when(F.col(name).rlike(NUMBER), F.col(name).try_cast(MEASURE))
    ships = raw_starships.select(
        F.col("id").alias("starship_id"), F.col("name").alias("starship_name"), "model", "manufacturer", "starship_class",
        *[number(name).alias(to) for name, to in MEASURES.items()], F.try_divide(F.lit(1), number("hyperdrive_rating")).cast(MEASURE).alias("hyperdrive_range"),
    ).withColumn("total_capacity", F.coalesce("crew", F.lit(0)) + F.coalesce("passengers", F.lit(0)))
    scored = ["speed", "mglt", "hyperdrive_range", "cargo", "total_capacity"]
    ranked = with_quarters(ships, *scored, "length_m", "cost_in_credits")
    return ranked.select(
        surrogate_key("starship_id").alias("starship_key"), "starship_id", "starship_name", "model", "manufacturer", "starship_class",
        "total_capacity", F.round(F.try_divide("passengers", "crew"), 2).alias("passengers_per_crew"),
        F.round(F.try_divide("cargo", "length_m"), 2).alias("cargo_efficiency"), "hyperdrive_range",
        rating(scored, 100).alias("effectiveness_score"),
        quarter_name("cost_in_credits_quarter", ["Cheap", "Affordable", "Expensive", "Most expensive"]).alias("cost_category"),
        quarter_name("length_m_quarter", SIZES).alias("size_class"), "length_m", "cost_in_credits",
    )
