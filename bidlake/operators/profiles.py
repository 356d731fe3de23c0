"""Audience profiles: summed tag weights per user, and their stored form.

A profile is long-form rows ``(user, tag, weight)``.  A user seen only in
rows without tags keeps one row with a null tag and weight 0, so that every
user appears; users with tags get no such row.  The marker rows ride along
with the tag rows through one aggregation, and a window over the already
aggregated rows (one per user and tag) drops the markers that are not
needed, so a hot user never gathers its raw rows in one task.  Where each row
has tags anyway, there are no markers and no window; where profiles are
stored, one list per user, markers simply leave the list empty.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bidlake.operators import tags as tg
from bidlake.operators.identity import user_ids, with_user_ids
from bidlake.operators.joins import lookup_join


def _null_tag() -> Column:
    return F.lit(None).cast("string")


def sum_entries(entries: DataFrame, *user: str) -> DataFrame:
    """``(user, tag, weight)``: summed weights, markers of users included."""
    return entries.groupBy(*user, "tag").agg(F.sum("weight").cast("long").alias("weight"))


def finish_profiles(entries: DataFrame, user: str) -> DataFrame:
    """Sum ``(user, tag, weight)`` entries; keep a null-tag row only for users without tags."""
    has_tags = F.max(F.col("tag").isNotNull().cast("int")).over(Window.partitionBy(user))
    return (sum_entries(entries, user).withColumn("_has_tags", has_tags)
            .where(F.col("tag").isNotNull() | (F.col("_has_tags") == 0))
            .drop("_has_tags"))


def id_list_profiles(rows: DataFrame, stop_words: DataFrame | None, always_tagged: bool = False) -> DataFrame:
    """Profiles keyed by the exact id list ``user_ids`` from rows of ``tags.row_tags``.

    ``['IM: a']`` and ``['IM: a', 'MC: b']`` are different users.  With
    ``always_tagged`` every row has a tag that is no keyword, and so has every
    user: the tag entries are then shuffled once.
    """
    entries = tg.tag_entries(F.col("plain"), F.col("words"), rows=False, marker=not always_tagged,
                             weighted=F.col("weighted"))
    weights = tg.entry_weights(rows, entries, ["user_ids"], stop_words)
    return sum_entries(weights, "user_ids") if always_tagged else finish_profiles(weights, "user_ids")


def credited_entries(rows: DataFrame, stop_words: DataFrame | None, keep: Sequence[str] = (),
                     markers: bool = True) -> DataFrame:
    """``(keep, user_id, tag, weight)``: tags of rows from ``with_families``, credited to each row's first id.

    ``markers`` adds an entry without a tag for every other id of a row, so
    that these are users too.
    """
    tagged = F.transform(tg.tag_entries(F.col("plain"), F.col("words"), rows=False, weighted=F.col("weighted")),
                         lambda e: F.struct(F.col("user_ids")[0].alias("user_id"), e["tag"].alias("tag"),
                                            e["weight"].alias("weight"), e["keyword"].alias("keyword")))
    if markers:
        others = F.slice("user_ids", F.lit(2), F.size("user_ids"))
        tagged = F.concat(tagged, F.transform(others, lambda i: F.struct(
            i.alias("user_id"), _null_tag().alias("tag"), F.lit(0).alias("weight"), F.lit(False).alias("keyword"))))
    return tg.without_stop_words(rows.select(*keep, F.inline(tagged)), stop_words)


def primary_id_entries(log: DataFrame, tags: Column) -> DataFrame:
    """``(user_id, tag, weight)`` entries: a row's tags go to its first id, every id is a user.

    One generator emits both the tag entries of the first id and a marker
    for each id, so the log is scanned once.
    """
    rows = log.select(user_ids().alias("ids"), tags.alias("tags"))
    entry = "struct<user_id:string,tag:string,weight:bigint>"
    tagged = F.transform("tags", lambda t: F.struct(
        F.col("ids")[0].alias("user_id"), t.alias("tag"), F.lit(1).cast("long").alias("weight")))
    marked = F.transform("ids", lambda i: F.struct(
        i.alias("user_id"), _null_tag().alias("tag"), F.lit(0).cast("long").alias("weight")))
    both = F.when(F.size("ids") > 0, F.concat(tagged.cast(f"array<{entry}>"),
                                               marked.cast(f"array<{entry}>")))
    return rows.select(F.inline_outer(both)).where(F.col("user_id").isNotNull())


def primary_id_profiles(log: DataFrame, tags: Column | None = None) -> DataFrame:
    """``(user_id, tag, weight)``: ad-slot tags (or ``tags``) credited to each row's first id."""
    entries = primary_id_entries(log, tags if tags is not None else tg.ad_slot())
    return finish_profiles(entries, "user_id")


def component_entries(entries: DataFrame, components: DataFrame) -> DataFrame:
    """``(component, tag, weight)`` from ``(user_id, tag, weight)`` entries and ``(id, component)`` labels.

    Tags are first summed per id (a partial aggregate), then joined to the
    id's component, so the biggest component never gathers raw log rows.  The
    labels are read once: an id without tags stays as an entry without a tag,
    so every component appears.
    """
    per_id = sum_entries(entries.where(F.col("tag").isNotNull()), "user_id")
    linked = components.join(per_id, components["id"] == per_id["user_id"], "left")
    return linked.select("component", "tag", F.coalesce("weight", F.lit(0)).alias("weight"))


def component_profiles(log: DataFrame, components: DataFrame,
                       tags: Column | None = None) -> DataFrame:
    """``(component, tag, weight)``: each row's tags credited once to its first id's component."""
    entries = primary_id_entries(log, tags if tags is not None else tg.ad_slot())
    return finish_profiles(component_entries(entries, components), "component")


def in_segments(profiles: DataFrame, segments: DataFrame, user: str) -> DataFrame:
    """``(segment, user)``: the users whose ``(user, tag, weight)`` profile meets a segment's rules.

    ``segments`` holds ``(segment, needed, barred)``: ``needed`` maps each tag
    that a user must have to its least weight, and ``barred`` lists the tags
    that a user must not have.  Only the entries that a rule names are
    compared, so a large profile costs no more than the rules.  Nobody is in a
    segment that needs no tag.
    """
    wanted = F.transform(F.map_entries("needed"), lambda e: F.struct(e["key"].alias("tag"), e["value"].cast("long").alias("least")))
    unwanted = F.transform(F.array_distinct("barred"), lambda t: F.struct(t.alias("tag"), F.lit(None).cast("long").alias("least")))
    rules = segments.select("segment", F.size("needed").alias("n_needed"),
                            F.inline(F.concat(wanted, F.coalesce(unwanted, F.array().cast("array<struct<tag:string,least:bigint>>")))))
    named = lookup_join(profiles, rules, "tag", "inner")
    is_barred = F.col("least").isNull()
    checked = named.groupBy("segment", "n_needed", user).agg(
        F.count_if(~is_barred & (F.col("weight") >= F.col("least"))).alias("met"), F.count_if(is_barred).alias("barred"))
    return checked.where((F.col("met") == F.col("n_needed")) & (F.col("barred") == 0)).select("segment", user)


def profile_entries(profiles: DataFrame, user: str, *by: str) -> DataFrame:
    """Per user (and ``by``): ``tags`` (pairs sorted by tag in binary order) and ``tags_text``.

    ``tags_text`` is ``'tag,weight,tag,weight'`` with nothing escaped; a
    user without tags gets ``[]`` and ``''``, whether its rows are those of
    ``finish_profiles`` or of ``sum_entries``.  A user's list is bounded by
    the number of distinct tags, not by its number of log rows.
    """
    pair = F.when(F.col("tag").isNotNull(),
                  F.struct(F.col("tag").alias("tag"), F.col("weight").cast("long").alias("weight")))
    grouped = profiles.groupBy(*by, user).agg(F.array_sort(F.collect_list(pair)).alias("tags"))
    text = F.array_join(F.transform("tags", lambda p: F.concat(
        p["tag"], F.lit(","), p["weight"].cast("string"))), ",")
    return grouped.select(*by, F.col(user).alias("user_key"), "tags", text.alias("tags_text"))


def with_families(log: DataFrame, families: Sequence[str], **lookups) -> DataFrame:
    """Rows with ids, their ``user_ids`` list and the tags of ``families``."""
    rows = with_user_ids(log, "user_ids").where(F.size("user_ids") > 0)
    return tg.row_tags(rows, families, **lookups)
