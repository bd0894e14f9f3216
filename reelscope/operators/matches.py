"""Titles that are the same film or series in different writing.

Titles are compared by a key without case, accents and punctuation. Two keys match if they differ in at
most a tenth of their characters and hold the same numbers, and matches chain into groups. No two
titles are compared that can't match: a key is cut into one segment more than the edits allowed, so
one segment survives them, at a place that the other edits can only move so far. Keys meet where
such a segment is found.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelscope.operators.components import smallest_reachable
from reelscope.operators.joins import splittable_join
from reelscope.operators.repair import with_provider_ids
from reelscope.session import stored

# Characters of the longer key for each edit allowed.
PER_EDIT = 10


def match_key(title: str) -> str:
    """The title without accents, case and punctuation, with single spaces between its words."""
    plain = "".join(c for c in unicodedata.normalize("NFKD", title) if not unicodedata.category(c).startswith("M"))
    return " ".join("".join(c if c.isalnum() else " " for c in plain.lower()).split())


def held_segments(key: str) -> list[str]:
    """What a key is found by: its segments, for each number of edits that a longer key may allow.

    For n edits, they are the first n + 1 parts of equal size.
    """
    found = []
    for edits in range(max(1, len(key) // PER_EDIT), len(key) // (PER_EDIT - 1) + 1):
        size = len(key) // (edits + 1)
        found += [f"{edits} {i} {key[i * size:(i + 1) * size]}" for i in range(edits + 1)]
    return found


def sought_segments(key: str) -> list[str]:
    """What a key looks for: parts that can be a segment of a matching key no longer than itself.

    Some segment is intact with i segments and i edits before it, and all other edits behind it.
    Shorter keys of nearly the same length have segments of one size, which are looked for together.
    """
    edits, found = len(key) // PER_EDIT, set()
    for length in range(len(key) - edits, len(key) + 1) if edits else []:
        more, size = len(key) - length, length // (edits + 1)
        for i in range(edits + 1):
            first = max(0, i * size - i, i * size + more - (edits - i))
            last = min(len(key) - size, i * size + i, i * size + more + (edits - i))
            found.update((i, start, size) for start in range(first, last + 1))
    return sorted({f"{edits} {i} {key[start:start + size]}" for i, start, size in found})


def title_matches(catalog: DataFrame, providers: DataFrame) -> DataFrame:
    """Each distinct (category, release_year, title), with its group's first title and sizes.

    Only titles of one category and year match; NULL is a year of its own. ``n_providers`` counts the
    known providers that carry a title of the group, by id or by slug. Titles without a letter or
    digit drop.
    """
    known = providers.select(F.col("provider_id").alias("_known"))
    rows = with_provider_ids(catalog.where("title is not null").select("provider_id", "category", "release_year", "title"), providers)
    carried = rows.join(known, F.col("provider_id") == F.col("_known"), "left").groupBy("category", "release_year", "title").agg(
        F.collect_set("_known").alias("ids"))

    def keyed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            keys = batch["title"].map(match_key)
            yield batch.assign(key=keys, numbers=keys.map(lambda k: " ".join(re.findall(r"\d+", k))))[keys != ""]

    titles = carried.mapInPandas(keyed, "category string, release_year int, title string, ids array<string>, key string, numbers string")
    place = F.concat_ws("\n", "category", F.coalesce(F.col("release_year").cast("string"), F.lit("")))
    titles = stored(titles.select("*", F.concat_ws("\n", place, "numbers").alias("place")), "title-keys")

    def segments(batches: Iterator[pd.DataFrame], of) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(segment=batch["key"].map(of)).explode("segment").dropna(subset="segment")

    def node(key: str):
        return F.concat_ws("\n", "place", key)

    nodes = titles.select("place", "key").distinct()
    form = "place string, key string, segment string"
    held = nodes.mapInPandas(lambda b: segments(b, held_segments), form)
    sought = nodes.mapInPandas(lambda b: segments(b, sought_segments), form).withColumnRenamed("key", "longer")
    # Spark expects as few segments as keys, and would broadcast them all.
    edits = f"length(longer) div {PER_EDIT}"
    links = (splittable_join(held.hint("merge"), sought, ["place", "segment"]).where("key <> longer")
             .where(f"length(longer) - length(key) between 0 and {edits} and levenshtein(key, longer, {edits}) >= 0")
             .select(node("key").alias("node"), node("longer").alias("root")))
    named = (titles.withColumn("node", node("key")).join(smallest_reachable(links), "node", "left")
             .withColumn("group", F.coalesce("root", "node")))
    named = stored(named.select("category", "release_year", "title", "ids", "group"), "title-groups")
    groups = named.groupBy("group").agg(F.min("title").alias("group_title"), F.count("*").alias("n_titles"))
    offers = named.select("group", F.explode("ids").alias("id")).groupBy("group").agg(F.countDistinct("id").alias("n_providers"))
    return (splittable_join(named, groups.join(offers, "group", "left"), ["group"])
            .select("category", "release_year", "title", "group_title", "n_titles",
                    F.coalesce("n_providers", F.lit(0)).cast("long").alias("n_providers")))
