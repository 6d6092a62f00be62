"""Default study parameters shared by the plans."""

from threadscope.jobs.topic_search import Topic

# Phrases for the claims whose spread is tracked. Article tags preserve this order and spelling.
WATCHED_PHRASES = (
    "myocarditis",
    "depopulate",
    "lab leak",
    "bioweapon",
    "bio weapon",
    "5g",
    "microchip",
    "event 201",
    "flu-like",
    "exaggerated flu",
)

PANDEMIC_TOPIC = Topic(
    terms=("covid", "coronavirus"),
    phrases=WATCHED_PHRASES,
    start="2020-01-01",
    end="2022-12-31",
)

# Tags for articles that claim the virus has an artificial origin.
ORIGIN_TAGS = ("lab leak", "bioweapon")
