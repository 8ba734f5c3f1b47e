"""Names and pairs that the models are given, in the exact spelling that the rules compare with."""

# Saga characters flagged as force users (compared with the lower-cased name).
FORCE_USERS = [
    "luke skywalker", "darth vader", "obi-wan kenobi", "yoda",
    "emperor palpatine", "count dooku", "qui-gon jinn", "mace windu",
    "rey", "kylo ren", "anakin skywalker", "leia organa",
    "ahsoka tano", "darth maul",
]

# Person and species pairs seeded into the character-species links,
# as (people_id, species_id).
SEEDED_CHARACTER_SPECIES = [(1, 1), (2, 2), (3, 2), (4, 1)]
