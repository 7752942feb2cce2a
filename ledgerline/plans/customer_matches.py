"""People recorded as several customers because their name was mistyped."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ledgerline.operators.components import connected_components


@F.pandas_udf(StringType())
def plain_text(texts: pd.Series) -> pd.Series:
    """Text in lower case and composed accents, with single spaces inside and none around."""
    return texts.map(lambda t: unicodedata.normalize("NFC", " ".join(t.lower().split())), na_action="ignore")


def slip_keys(name: Column) -> Column:
    """Keys that two names share exactly if they differ by at most one slip.

    Kind 0 is the name itself (``whole``) and the name without any one character:
    a longer name meets the shorter one there. Kind 1 leaves out the character at a
    given place, where names with another character in that place meet. Kind 2 puts
    two neighbouring characters in order, where names with the two swapped meet.
    """

    def key(kind: int, text: Column, place: Column, whole: bool = False) -> Column:
        return F.struct(F.lit(kind).alias("kind"), text.alias("text"), place.cast("int").alias("place"), F.lit(whole).alias("whole"))

    def without(i: Column) -> Column:
        return F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))

    def in_order(i: Column) -> Column:
        one, two = F.substring(name, i, F.lit(1)), F.substring(name, i + 1, F.lit(1))
        return F.concat(F.substring(name, F.lit(1), i - 1), F.least(one, two), F.greatest(one, two), F.substring(name, i + 2, F.length(name)))

    places = F.sequence(F.lit(1), F.length(name))
    return F.concat(
        F.array(key(0, name, F.lit(0), whole=True)),
        F.transform(places, lambda i: key(0, without(i), F.lit(0))),
        F.transform(places, lambda i: key(1, without(i), i)),
        F.transform(F.slice(places, F.lit(1), F.length(name) - 1), lambda i: key(2, in_order(i), i)),
    )


def customers_recorded_twice(dim_users: DataFrame) -> DataFrame:
    """Customers of the same city and age whose names are equal or one slip apart,
    directly or through others, as groups of two or more.

    A slip is one character added, removed or replaced, or two neighbours swapped.
    Case, outer and repeated white space and the way accents are stored don't count.
    Customers without a first name, last name, city or age match nobody.

    Equal names are one node, so a very common name makes no pairs. Names meet in
    shared keys instead of being compared: a key has at most as many names as there
    are characters to put into each of its places, however many customers there are.
    """
    named = (
        dim_users.withColumn("_first", plain_text("first_name"))
        .withColumn("_last", plain_text("last_name"))
        .withColumn("_city", plain_text("city"))
        .where("_first != '' AND _last != '' AND _city != '' AND age IS NOT NULL")
        .withColumn("_name", F.concat_ws(" ", "_first", "_last"))
    )
    same = ["_city", "age", "_name"]
    names = named.groupBy(*same).agg(F.min("user_id").alias("_node"))
    meetings = (
        names.select("_city", "age", "_node", F.explode(slip_keys(F.col("_name"))).alias("key"))
        .groupBy("_city", "age", "key.kind", "key.text", "key.place")
        .agg(F.collect_set("_node").alias("nodes"), F.bool_or("key.whole").alias("has_whole"))
        .where("size(nodes) > 1 AND (kind != 0 OR has_whole)")
    )
    links = meetings.select(F.explode("nodes").alias("a"), F.array_min("nodes").alias("b"))
    groups = connected_components(links).select(F.col("node").alias("_node"), "component")
    members = (
        named.join(names, same)
        .join(groups, "_node", "left")
        .withColumn("group_id", F.coalesce("component", "_node"))
        .select("group_id", "user_id", "first_name", "last_name", "age", "city")
    )
    sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size")).where("group_size > 1")
    return members.join(sizes, "group_id").select("group_id", "group_size", "user_id", "first_name", "last_name", "age", "city")
