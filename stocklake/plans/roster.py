"""Crew roster messages: one greeting per person listed in a roster response."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocklake.functions.json_fields import json_object_keys_or_null
from stocklake.sources.landed import read_table

# Greeting appended to every roster message.
GREETING = "Hello! :)"
# People stay text at first, so that an odd element spoils only its own fields.
ROSTER_SCHEMA = "number int, people array<string>"
PERSON_SCHEMA = "craft string, name string"

# Roster used when a response is unusable: (craft, name) pairs, 12 people.
FALLBACK_ROSTER = [
    ("ISS", "Oleg Kononenko"),
    ("ISS", "Nikolai Chub"),
    ("ISS", "Tracy Caldwell Dyson"),
    ("ISS", "Matthew Dominick"),
    ("ISS", "Michael Barratt"),
    ("ISS", "Jeanette Epps"),
    ("ISS", "Alexander Grebenkin"),
    ("ISS", "Butch Wilmore"),
    ("ISS", "Sunita Williams"),
    ("Tiangong", "Li Guangsu"),
    ("Tiangong", "Li Cong"),
    ("Tiangong", "Ye Guangfu"),
]
# Head count that goes with the fallback roster.
FALLBACK_NUMBER = 12


def _people(listed):
    """Craft and name of each ``listed`` element, both NULL unless it is an object.

    An element that is text may read like an object, so its type is looked up in the payload.
    """
    typed = F.try_variant_get(F.try_parse_json("payload"), "$.people", "array<variant>")

    def person(element, place):
        is_object = F.startswith(F.schema_of_variant(F.get(typed, place)), F.lit("OBJECT"))
        fields = F.when(is_object, F.from_json(element, PERSON_SCHEMA))
        return F.struct(fields["craft"].alias("craft"), fields["name"].alias("name"))

    return F.transform(listed, person)


def messages(responses: DataFrame, fallback=FALLBACK_ROSTER, fallback_number: int = FALLBACK_NUMBER,
             greeting: str = GREETING) -> DataFrame:
    """One message per person of each response.

    A response is usable when it has no error and its payload is a JSON object
    with an integer ``number`` and an array ``people``; otherwise the fallback
    roster stands in.  ``number`` is the payload's own count, never the list
    length.  A NULL name or craft is written as 'None'.
    """
    parsed = F.from_json("payload", ROSTER_SCHEMA)
    usable = (F.col("error").isNull() & json_object_keys_or_null("payload").isNotNull()
              & parsed["number"].isNotNull() & parsed["people"].isNotNull())
    default_people = F.array(*[F.struct(F.lit(c).alias("craft"), F.lit(n).alias("name")) for c, n in fallback])
    rows = responses.select(
        "request_id",
        F.when(usable, parsed["number"]).otherwise(F.lit(fallback_number)).alias("number"),
        F.when(usable, _people(parsed["people"])).otherwise(default_people).alias("people"))
    people = rows.select("request_id", "number", F.inline("people"))
    text = F.concat(F.coalesce("name", F.lit("None")), F.lit(" is currently in space flying on the "),
                    F.coalesce("craft", F.lit("None")), F.lit("! "), F.lit(greeting))
    return people.select("request_id", "number", "craft", "name", text.alias("message"))


def roster_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    return messages(read_table(spark, base_dir, "roster_feed"))
