"""Saga marts: starship and film facts, dimensions and bridges.

Aggregates over edges are computed before they are joined back to their
entity (one row per entity on each side), so the joins never fan out.
Ordered film lists are bounded by the number of films an entity appears in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions import MEASURE, classify, ratio, surrogate_key, whole_or_null
from ..operators.relational import order_code, ordered_concat, quarter_name, spread_row_numbers, with_quarters
from . import lexicon
from .saga_links import SIZES

FILM_ORDER = "episode_id ASC NULLS LAST, film_id ASC"


def film_list_per(edges: DataFrame, key: str, films: DataFrame, distinct: bool = True) -> DataFrame:
    """(key, film_count, film_list): distinct films per entity, titles in episode order.

    Pass ``distinct=False`` for edge sets that hold each pair once already
    (reconciled craft links), which saves a shuffle.
    """
    pairs = edges.select(key, "film_id")
    linked = (pairs.distinct() if distinct else pairs).join(films.select("film_id", "title", "episode_id"), "film_id")
    return linked.groupBy(key).agg(
        F.count(F.lit(1)).alias("film_count"),
        ordered_concat("title", ", ", FILM_ORDER).alias("film_list"),
    )


def fact_starships(starships: DataFrame, films: DataFrame, film_starship_edges: DataFrame) -> DataFrame:
    per_ship = film_list_per(film_starship_edges, "starship_id", films, distinct=False)
    ships = starships.select(
        "starship_id",
        F.col("name").alias("starship_name"),
        "starship_class",
        whole_or_null("cost_in_credits").alias("cost_in_credits"),
        "length",
        whole_or_null("max_atmosphering_speed").alias("max_atmosphering_speed"),
        "hyperdrive_rating",
        whole_or_null("mglt").alias("mglt"),
    )
    out = ships.join(per_ship, "starship_id", "left")
    return out.select(
        *ships.columns,
        F.coalesce(F.col("film_count"), F.lit(0)).cast("bigint").alias("film_count"),
        "film_list",
    )


def fact_sw_films(
    films: DataFrame,
    people: DataFrame,
    character_edges: DataFrame,
    planet_edges: DataFrame,
    species_edges: DataFrame,
    starship_edges: DataFrame,
    vehicle_edges: DataFrame,
) -> DataFrame:
    """Per-film cast make-up and linked-entity counts."""
    cast = character_edges.select("film_id", "people_id").distinct().join(
        people.select(
            "people_id",
            F.lower(F.trim("gender")).alias("gender"),
            F.coalesce(F.lower("name").isin(lexicon.FORCE_USERS), F.lit(False)).alias("force_user"),
        ),
        "people_id",
    )
    per_film = cast.groupBy("film_id").agg(
        F.count(F.lit(1)).alias("character_count"),
        F.count_if(F.col("gender") == "male").alias("male_count"),
        F.count_if(F.col("gender") == "female").alias("female_count"),
        F.count_if("force_user").alias("force_user_count"),
    )

    def distinct_count(edges: DataFrame, key: str, name: str) -> DataFrame:
        return edges.groupBy("film_id").agg(F.count_distinct(key).alias(name))

    out = films.select("film_id").join(per_film, "film_id", "left")
    for e, k, n in [
        (planet_edges, "planet_id", "planet_count"),
        (species_edges, "species_id", "species_count"),
        (starship_edges, "starship_id", "starship_count"),
        (vehicle_edges, "vehicle_id", "vehicle_count"),
    ]:
        out = out.join(distinct_count(e, k, n), "film_id", "left")
    counts = ["character_count", "male_count", "female_count", "force_user_count",
              "planet_count", "species_count", "starship_count", "vehicle_count"]
    out = out.select("film_id", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in counts])
    return out.select(
        "film_id", "character_count", "male_count", "female_count", "force_user_count",
        ratio("female_count", "character_count", 100, 1).alias("female_percentage"),
        ratio("force_user_count", "character_count", 100, 1).alias("force_percentage"),
        "planet_count", "species_count", "starship_count", "vehicle_count",
        ratio(F.col("vehicle_count") + F.col("starship_count"), "character_count", 1, 2)
        .alias("vehicles_per_character"),
    )


# ------------------------------------------------------------- dimensions


def standing(appearances: str, total: Column) -> Column:
    """How important someone or something is by its share of all films."""
    count = F.coalesce(F.col(appearances), F.lit(0))
    share = F.try_divide(count, total)
    return classify([(share >= 0.2, "Lead"), (share >= 0.05, "Major"), (count > 1, "Recurring"), (count == 1, "Single film")], "None")


def first_listed(text: str) -> Column:
    """The first entry of a comma list, as the catalogue names what matters most first."""
    return F.coalesce(F.nullif(F.lower(F.trim(F.get(F.split(text, ","), F.lit(0)))), F.lit("")), F.lit("unknown"))


def _trilogy(ep, other="Anthology Films"):
    return classify([(ep.between(1, 3), "Prequel Trilogy"), (ep.between(4, 6), "Original Trilogy"),
                     (ep.between(7, 9), "Sequel Trilogy")], other)


def _with_film_list(base: DataFrame, key: str, edges: DataFrame, films: DataFrame, distinct: bool = True) -> DataFrame:
    per = film_list_per(edges, key, films, distinct)
    out = base.join(per, key, "left")
    return out.withColumn("film_count", F.coalesce("film_count", F.lit(0)).cast("bigint")).withColumn(
        "film_list", F.coalesce("film_list", F.lit("None")))


def dim_sw_characters(people: DataFrame, planets: DataFrame, films: DataFrame, character_edges: DataFrame) -> DataFrame:
    """Character dimension: homeworld, ordered film list, importance by share of films, type and force flag.

    People without a gender are droids in the catalogue.  Nothing tells whose
    side a person is on, so the alignment stays NULL.
    """
    base = people.select(
        "people_id", F.col("name").alias("character_name"),
        F.col("height").cast(MEASURE).alias("height_cm"), F.col("mass").cast(MEASURE).alias("mass_kg"),
        "hair_color", "skin_color", "eye_color", "birth_year", "gender", "force_sensitive",
        F.col("homeworld_id").try_cast("bigint").alias("_planet_id"),
    )
    homes = planets.select(F.col("planet_id").alias("_planet_id"), F.col("name").alias("homeworld_name"))
    out = _with_film_list(base.join(homes, "_planet_id", "left"), "people_id", character_edges, films)
    total = films.select(F.count("*")).scalar()
    return out.select(
        surrogate_key("people_id").alias("character_key"), "people_id", "character_name", "height_cm", "mass_kg",
        "hair_color", "skin_color", "eye_color", "birth_year", "gender", "homeworld_name",
        "film_count", F.col("film_list").alias("film_appearances"),
        standing("film_count", total).alias("character_importance_tier"), F.lit(None).cast("string").alias("character_alignment"),
        classify([(F.trim("gender").isin("n/a", "none"), "Droid"), (F.trim("gender") == "unknown", "Unknown")], "Living").alias("character_type"),
        F.col("force_sensitive").alias("is_force_user"),
    )


def dim_sw_films(films: DataFrame, crawl: DataFrame, character_edges: DataFrame, planet_edges: DataFrame,
                 vehicle_edges: DataFrame, starship_edges: DataFrame, species_edges: DataFrame) -> DataFrame:
    """Film dimension with distinct linked-entity counts and saga, era and cast bands."""
    out = films.select("film_id", "title", "episode_id", "director", "producer", "release_date").join(
        crawl, "film_id", "left")
    counts = []
    for e, k, n in [(character_edges, "people_id", "character_count"), (planet_edges, "planet_id", "planet_count"),
                    (vehicle_edges, "vehicle_id", "vehicle_count"), (starship_edges, "starship_id", "starship_count"),
                    (species_edges, "species_id", "species_count")]:
        out = out.join(e.groupBy("film_id").agg(F.count_distinct(k).alias(n)), "film_id", "left")
        counts.append(n)
    out = out.select(*[c for c in out.columns if c not in counts],
                     *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in counts])
    ep, cc = F.col("episode_id"), F.col("character_count")
    total = None
    for c in counts:
        total = F.col(c) if total is None else total + F.col(c)
    return out.select(
        surrogate_key("film_id").alias("film_key"), "film_id", F.col("title").alias("film_title"), "episode_id",
        "opening_crawl", "director", "producer", "release_date",
        _trilogy(ep).alias("film_saga"),
        classify([(ep.between(1, 3), "Republic Era"), (ep.between(4, 6), "Imperial Era"),
                  (ep.between(7, 9), "New Republic Era")], "Various").alias("era"),
        F.year("release_date").alias("release_year"),
        *counts, total.alias("total_entity_count"),
        classify([(cc <= 10, "Small Cast"), (cc <= 25, "Medium Cast")], "Large Cast").alias("cast_size_category"),
        classify([(ep.isin(4, 5, 6), "Foundational"), (ep.isin(1, 2, 3, 7, 8, 9), "Main Saga")],
                 "Extended Universe").alias("film_importance"),
    )


def dim_sw_planets(planets: DataFrame, films: DataFrame, planet_edges: DataFrame, homeworld_edges: DataFrame) -> DataFrame:
    """Planet dimension: films, residents, size among all planets, density, main climate and terrain, importance.

    A planet is habitable as far as people and open water are recorded for it.
    """
    residents = homeworld_edges.groupBy("planet_id").agg(F.count_distinct("people_id").alias("character_count"))
    measured = with_quarters(planets.withColumn("diameter", F.nullif("diameter", F.lit(0))), "diameter")
    out = _with_film_list(measured, "planet_id", planet_edges, films).join(residents, "planet_id", "left")
    peopled, watered = F.coalesce(F.col("population") > 0, F.lit(False)), F.coalesce(F.col("surface_water") > 0, F.lit(False))
    surface = F.pi() * F.pow(F.col("diameter").cast("double"), F.lit(2))
    return out.select(
        surrogate_key("planet_id").alias("planet_key"), "planet_id", F.col("name").alias("planet_name"),
        "rotation_period", "orbital_period", "diameter", "climate", "gravity", "terrain", "surface_water", "population",
        quarter_name("diameter_quarter", SIZES).alias("size_classification"),
        first_listed("climate").alias("climate_classification"), first_listed("terrain").alias("primary_terrain_classification"),
        F.try_divide(F.col("population").cast("double"), surface).alias("population_density"),
        "film_count", F.coalesce("character_count", F.lit(0)).alias("character_count"), F.col("film_list").alias("film_appearances"),
        classify([(peopled & watered, "High"), (peopled | watered, "Medium")], "Low").alias("habitability"),
        standing("film_count", films.select(F.count("*")).scalar()).alias("narrative_importance"),
    )


def co_appearing_people(species_edges: DataFrame, character_edges: DataFrame) -> DataFrame:
    """(species_id, character_count): the distinct people of all films that a species appears in.

    A film's cast becomes a few bitmaps of people ids; a species unites those
    of its films, so no pair of a species and a person is formed.
    """
    casts = character_edges.groupBy("film_id", F.bitmap_bucket_number("people_id").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("people_id")).alias("people"))
    united = species_edges.select("film_id", "species_id").distinct().join(casts, "film_id").groupBy("species_id", "part").agg(
        F.bitmap_or_agg("people").alias("people"))
    return united.groupBy("species_id").agg(F.sum(F.bitmap_count("people")).alias("character_count"))


def dim_sw_species(species: DataFrame, species_edges: DataFrame, character_edges: DataFrame,
                   raw_species: DataFrame, films: DataFrame) -> DataFrame:
    """Species dimension: films, co-appearing people, type, sentience, and size and lifespan among all species."""
    films_per = species_edges.groupBy("species_id").agg(F.count_distinct("film_id").alias("film_count"))
    colours = raw_species.select(F.col("id").alias("species_id"), "skin_colors", "hair_colors", "eye_colors")
    measured = with_quarters(species, "average_height", "average_lifespan")
    out = measured.join(colours, "species_id", "left").join(films_per, "species_id", "left").join(
        co_appearing_people(species_edges, character_edges), "species_id", "left")
    lives = ["Short-lived", "Below average", "Above average", "Long-lived"]
    return out.select(
        surrogate_key("species_id").alias("species_key"), "species_id", F.col("name").alias("species_name"),
        "classification", "designation", "average_height", "skin_colors", "hair_colors", "eye_colors",
        "average_lifespan", "language", F.col("homeworld").alias("homeworld_id"), surrogate_key("homeworld").alias("homeworld_key"),
        F.coalesce("film_count", F.lit(0)).alias("film_count"), F.coalesce("character_count", F.lit(0)).alias("character_count"),
        first_listed("classification").alias("species_type"), first_listed("designation").alias("sentience_level"),
        quarter_name("average_height_quarter", SIZES).alias("size_classification"),
        quarter_name("average_lifespan_quarter", lives).alias("longevity_classification"),
        standing("film_count", films.select(F.count("*")).scalar()).alias("narrative_importance"),
    )


def rating(measures: list[str], top: int) -> Column:
    """The mean quarter of some measures, from 0 (lowest in all) to ``top``; unstated measures count as lowest."""
    quarters = [F.coalesce(F.col(f"{name}_quarter"), F.lit(1)) - 1 for name in measures]
    return F.round(sum(quarters[1:], quarters[0]) * top / (3 * len(measures)), 1).cast("double")


def dim_sw_vehicles(vehicles: DataFrame, films: DataFrame, vehicle_edges: DataFrame) -> DataFrame:
    """Vehicle dimension with films and a rating from 0 to 10.

    The rating is the mean quarter that the vehicle reaches among all vehicles
    in speed, cargo and seats.  A vehicle's faction isn't recorded and stays NULL.
    """
    measures = ["max_atmosphering_speed", "cargo_capacity", "total_capacity"]
    out = _with_film_list(with_quarters(vehicles, *measures), "vehicle_id", vehicle_edges, films, distinct=False)
    return out.select(
        surrogate_key("vehicle_id").alias("vehicle_key"), "vehicle_id", "vehicle_name", "model", "manufacturer", "vehicle_class",
        "vehicle_size", "vehicle_purpose", "terrain_capability",
        F.col("film_count").alias("film_appearances_count"), F.col("film_list").alias("film_appearances"),
        F.lit(None).cast("string").alias("faction_affiliation"), rating(measures, 10).alias("effectiveness_rating"),
        F.col("is_notable_vehicle").alias("is_iconic"),
    )


def fact_sw_characters(people: DataFrame) -> DataFrame:
    """Character fact: attributes, placeholders for links that other marts count, and a tier by name.

    Tier A holds the known force users.  The affiliation isn't recorded and stays NULL.
    """
    force = F.coalesce(F.lower("name").isin(lexicon.FORCE_USERS), F.lit(False))
    none = lambda kind, *names: [F.lit(None).cast(kind).alias(name) for name in names]
    return people.select(
        surrogate_key("people_id").alias("character_key"), F.col("people_id").alias("character_id"), F.col("name").alias("character_name"),
        F.col("homeworld").alias("homeworld_id"), F.col("height").alias("height_cm"), F.col("mass").alias("mass_kg"),
        "hair_color", "eye_color", "skin_color", "birth_year", "gender",
        *none("bigint", "species_id", "film_appearances", "vehicle_count", "starship_count"), *none("string", "film_list", "affiliation"),
        force.alias("force_sensitive"), F.when(force, "A").otherwise("B").alias("character_tier"),
        F.col("created").alias("fetch_timestamp"), F.col("edited").alias("processed_timestamp"),
    )


# ---------------------------------------------------------------- bridges


LONG_RANGE = (-(2**63), 2**63 - 1)
INT_RANGE = (-(2**31), 2**31 - 1)


def _appearances(rows: DataFrame, entity: str, films: DataFrame) -> DataFrame:
    """Appearance orders, first flags and the entity's film count on each bridge row.

    Orders are per entity: by episode (missing episodes last, as 999) and by
    release date (missing last), both ending in the film id.  Each order is
    packed into one exact number per row, and rows are numbered per entity by
    ``spread_row_number``, so a person or planet present in most films is
    numbered by many tasks, not one.
    """
    episode = F.coalesce(F.col("episode_id"), F.lit(999))
    days = F.coalesce(F.datediff(F.col("release_date"), F.lit("1970-01-01").cast("date")), F.lit(INT_RANGE[1]))
    codes = [
        order_code((episode, *INT_RANGE), (F.col("film_id"), *LONG_RANGE)).alias("_chrono_pos"),
        order_code((days, *INT_RANGE), (F.col("film_id"), *LONG_RANGE)).alias("_release_pos"),
    ]
    # A film listed twice for one entity gives identical rows; numbering the
    # copies makes copy k take the k-th number in both orders.
    copy = F.row_number().over(Window.partitionBy(entity, "film_id").orderBy("film_id"))
    placed = rows.select("*", *codes, copy.alias("_copy"))
    # Quantiles come from the film table: an entity's rows are distinct films, so
    # ranges of films split even the most frequent entity evenly.
    film_codes = films.select("film_id", "episode_id", "release_date").select(*codes)
    ranked = spread_row_numbers(
        placed, entity,
        [("_chrono_pos", "chronological_appearance_number"), ("_release_pos", "release_order_appearance_number")],
        "entity_film_count", sample=film_codes, tiebreak=["_copy"],
    )
    total = films.select(F.count_distinct("film_id")).scalar()
    return ranked.drop("_chrono_pos", "_release_pos", "_copy").withColumn("total_films", total)


def bridge_sw_films_planets(films: DataFrame, planets: DataFrame, planet_edges: DataFrame) -> DataFrame:
    """Film-by-planet bridge with appearance orders; a scene is named after the planet's main terrain."""
    rows = planet_edges.select("film_id", "planet_id").join(
        films.select("film_id", F.col("title").alias("film_title"), "release_date", "episode_id"), "film_id"
    ).join(planets.select("planet_id", F.col("name").alias("planet_name"), "climate", "terrain"), "planet_id")
    r = _appearances(rows, "planet_id", films)
    return r.select(
        surrogate_key("film_id", "planet_id").alias("film_planet_key"), surrogate_key("film_id").alias("film_key"),
        surrogate_key("planet_id").alias("planet_key"), "film_id", "planet_id", "film_title", "planet_name",
        "episode_id", _trilogy(F.col("episode_id")).alias("film_saga"), F.year("release_date").alias("release_year"),
        "climate", "terrain", "chronological_appearance_number", "release_order_appearance_number",
        ratio("entity_film_count", "total_films", 100, 1).alias("saga_appearance_percentage"),
        (F.col("chronological_appearance_number") == 1).alias("is_first_chronological_appearance"),
        (F.col("release_order_appearance_number") == 1).alias("is_first_release_appearance"),
        standing("entity_film_count", F.col("total_films")).alias("planet_significance"), first_listed("terrain").alias("scene_type"),
    )


def character_film_labels(films: DataFrame, people: DataFrame, character_edges: DataFrame) -> DataFrame:
    """Person-by-film rows with the person's role in the saga and weight in the film.

    The role follows the person's share of all films, the weight compares the
    person's films with the mean of the film's cast.
    """
    pairs = character_edges.select("film_id", F.col("people_id").alias("character_id"))
    counts = pairs.distinct().groupBy("character_id").agg(F.count("*").alias("films_of_character"))
    counted = pairs.join(counts, "character_id")
    casts = counted.groupBy("film_id").agg(F.avg("films_of_character").alias("films_of_cast"))
    rows = counted.join(casts, "film_id").join(
        films.select("film_id", F.col("title").alias("film_title"), "episode_id", "release_date"), "film_id"
    ).join(people.select(F.col("people_id").alias("character_id"), F.col("name").alias("character_name")), "character_id")
    mine, mean = F.col("films_of_character"), F.col("films_of_cast")
    return rows.select(
        "film_id", "character_id", "film_title", "episode_id", "release_date", "character_name",
        standing("films_of_character", films.select(F.count("*")).scalar()).alias("character_role"), F.lit(None).cast("string").alias("character_alignment"),
        classify([(mine >= 2 * mean, "Central"), (mine > mean, "Prominent")], "Background").alias("film_significance"),
    )


def bridge_sw_characters_films(films: DataFrame, labels: DataFrame) -> DataFrame:
    """Person-by-film bridge; the narrative role tells whether the person enters, returns or leaves the story."""
    r = _appearances(labels, "character_id", films)
    place, last = F.col("chronological_appearance_number"), F.col("entity_film_count")
    return r.select(
        surrogate_key("character_id", "film_id").alias("character_film_key"),
        surrogate_key("character_id").alias("character_key"), surrogate_key("film_id").alias("film_key"),
        "character_id", "film_id", "character_name", "film_title", "episode_id", "character_role",
        _trilogy(F.col("episode_id")).alias("film_saga"), F.year("release_date").alias("release_year"),
        "chronological_appearance_number", "release_order_appearance_number", last.alias("character_film_count"),
        ratio("entity_film_count", "total_films", 100, 1).alias("saga_appearance_percentage"),
        (place == 1).alias("is_first_chronological_appearance"),
        (F.col("release_order_appearance_number") == 1).alias("is_first_release_appearance"),
        classify([(last == 1, "Only appearance"), (place == 1, "Introduction"), (place == last, "Last appearance")], "Return").alias("narrative_role"),
        "character_alignment", "film_significance",
    )


def bridge_sw_starships_pilots(starships: DataFrame, people: DataFrame, planets: DataFrame, films: DataFrame,
                               character_edges: DataFrame, starship_edges: DataFrame, pilot_edges: DataFrame) -> DataFrame:
    """Recorded pilots of each ship with the films that both appear in.

    Skill is the number of ship classes a pilot flies, experience the number
    of ships.  A pairing is iconic when the two share every film of the ship
    and more than one, and a signature ship is the pilot's only one.  The era
    is that of the first shared episode.
    """
    pairs = pilot_edges.select("starship_id", "pilot_id").distinct()
    crew = character_edges.select("film_id", F.col("people_id").alias("pilot_id")).distinct()
    ships = starship_edges.select("film_id", "starship_id").distinct()
    together = pairs.join(crew, "pilot_id").join(ships, ["film_id", "starship_id"]).join(films.select("film_id", "episode_id"), "film_id")
    shared = together.groupBy("pilot_id", "starship_id").agg(F.count("*").alias("film_appearance_overlap"), F.min("episode_id").alias("first_shared_episode"))
    details = starships.select("starship_id", F.col("name").alias("starship_name"), "model", "manufacturer", "starship_class", F.col("cost_in_credits").alias("cost"))
    pilots = people.select(F.col("people_id").alias("pilot_id"), F.col("name").alias("pilot_name"), "gender", "birth_year", "force_sensitive",
                           F.col("homeworld_id").try_cast("bigint").alias("planet_id"))
    homes = planets.select("planet_id", F.col("name").alias("homeworld_name"))
    flown = pairs.join(details.select("starship_id", "starship_class"), "starship_id").groupBy("pilot_id").agg(
        F.count("*").alias("ships_piloted_count"), F.count_distinct("starship_class").alias("ship_class_versatility"))
    # Film lists only for recorded pilots and their ships, not for everyone.
    lists = [
        film_list_per(links.join(pairs.select(key).distinct(), key, "left_semi"), key, films, distinct=False).select(
            key, F.col("film_count").alias(f"{name}_film_count"), F.col("film_list").alias(f"{name}_film_appearances"))
        for links, key, name in ((crew, "pilot_id", "pilot"), (ships, "starship_id", "starship"))
    ]
    out = pairs.join(details, "starship_id").join(pilots, "pilot_id").join(homes, "planet_id", "left").join(flown, "pilot_id").join(
        shared, ["pilot_id", "starship_id"], "left").join(lists[0], "pilot_id", "left").join(lists[1], "starship_id", "left")
    count = lambda name: F.coalesce(name, F.lit(0)).cast("bigint")
    overlap = count("film_appearance_overlap")
    level = lambda name, labels: classify([(F.col(name) >= 4, labels[0]), (F.col(name) >= 2, labels[1])], labels[2])
    return out.select(
        surrogate_key("starship_id", "pilot_id").alias("starship_pilot_id"), surrogate_key("starship_id").alias("starship_key"),
        surrogate_key("pilot_id").alias("pilot_key"), "starship_id", "starship_name", "pilot_id", "pilot_name", "model", "manufacturer",
        "starship_class", "cost", "gender", "birth_year", "homeworld_name", "force_sensitive",
        count("pilot_film_count").alias("pilot_film_count"), count("starship_film_count").alias("starship_film_count"),
        "pilot_film_appearances", "starship_film_appearances", overlap.alias("film_appearance_overlap"),
        level("ship_class_versatility", ["All-round", "Versatile", "Specialised"]).alias("pilot_skill"),
        level("ships_piloted_count", ["Veteran", "Experienced", "Basic"]).alias("pilot_experience"),
        "ships_piloted_count", "ship_class_versatility",
        ((overlap > 1) & (overlap == count("starship_film_count"))).alias("is_iconic_pairing"),
        (F.col("ships_piloted_count") == 1).alias("is_signature_ship"),
        F.when(overlap > 0, _trilogy(F.col("first_shared_episode"))).alias("story_era"),
    )


def star_wars_obt(people: DataFrame, planets: DataFrame, character_edges: DataFrame, films: DataFrame) -> DataFrame:
    """Person-by-film wide table with the person's own homeworld; people with no film keep one row."""
    c = people.select(
        surrogate_key("people_id").alias("character_key"), "people_id", F.col("name").alias("character_name"),
        F.col("height").cast(MEASURE).alias("height_cm"), F.col("mass").cast(MEASURE).alias("mass_kg"), "hair_color",
        "skin_color", "eye_color", "birth_year", "gender", F.col("homeworld_id").try_cast("bigint").alias("planet_id"))
    p = planets.select(surrogate_key("planet_id").alias("planet_key"), F.col("planet_id").alias("_planet_id"),
                       F.col("name").alias("planet_name"), "climate", "terrain", "population")
    f = films.select(surrogate_key("film_id").alias("film_key"), "film_id", F.col("title").alias("film_title"), "episode_id",
                     "director", "release_date")
    appearances = character_edges.select("people_id", "film_id").distinct().join(f, "film_id")
    out = c.join(p, F.col("planet_id") == F.col("_planet_id"), "left").join(appearances, "people_id", "left")
    return out.select(
        "character_key", "people_id", "character_name", "height_cm", "mass_kg", "hair_color", "skin_color",
        "eye_color", "birth_year", "gender", "planet_key", F.col("_planet_id").alias("planet_id"), "planet_name",
        "climate", "terrain", "population", "film_key", "film_id", "film_title", "episode_id", "director",
        "release_date",
    )
