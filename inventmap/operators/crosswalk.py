"""Map the reports' legacy area ids and titles to the current boundaries."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_union,
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    explode,
    lit,
    size,
    try_divide,
    when,
)

from inventmap import settings
from inventmap.functions.numeric import sum_where
from inventmap.functions.text import legacy_key, name_key, name_words, replace_values
from inventmap.operators.joins import lookup_join
from inventmap.operators.ranking import with_rank, top_k
from inventmap.runtime import materialize


def resolve_areas(
    df: DataFrame,
    boundaries: DataFrame,
    overrides: Mapping[str, str] = settings.AREA_OVERRIDES,
) -> DataFrame:
    """Add name_key, cbsa_geoid, cbsa_name and matched_by to rows with an id_code and a source_title.

    Matches by name first, since area codes can change, and falls back to the code for renamed areas. No rows
    are dropped or duplicated: unmatched rows keep their code and title. If the boundaries have an ``aliases``
    column, titles are matched against the aliases.
    """
    names = _explode_aliases(boundaries)
    name_lookup = names.groupBy(name_key(col("area_name")).alias("name_key")).agg(
        F.max("geoid").alias("named")
    )
    geoid_lookup = boundaries.select(col("geoid").alias("cbsa_geoid"), "area_name")

    legacy_geoid = legacy_key(col("id_code"))
    keyed = lookup_join(
        df.withColumn("name_key", name_key(col("source_title"))),
        name_lookup,
        ["name_key"],
        "left",
    )
    keyed = keyed.withColumn(
        "cbsa_geoid", coalesce("named", replace_values(legacy_geoid, overrides))
    )
    matched_by = (
        when(col("named").isNotNull(), "name")
        .when(col("area_name").isNull(), "none")
        .when(col("cbsa_geoid") != legacy_geoid, "override")
        .otherwise("code")
    )
    return (
        lookup_join(keyed, geoid_lookup, ["cbsa_geoid"], "left")
        .withColumns(
            {
                "cbsa_name": coalesce("area_name", "source_title"),
                "matched_by": matched_by,
            }
        )
        .drop("named", "area_name")
    )


def _explode_aliases(boundaries: DataFrame) -> DataFrame:
    return (
        boundaries.withColumn("area_name", explode("aliases"))
        if "aliases" in boundaries.columns
        else boundaries
    )


def has_boundary() -> Column:
    """Return a predicate for resolved rows that matched a boundary."""
    return col("matched_by") != "none"


def build_crosswalk(df: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Resolve each distinct (id, title) pair and count the classes it occurs in. Null titles become ''."""
    pairs = df.groupBy("id_code", "source_title").agg(
        count_distinct("class_code").alias("classes")
    )
    return (
        resolve_areas(pairs, boundaries)
        .fillna("", ["source_title", "name_key", "cbsa_name"])
        .select(
            "id_code",
            "source_title",
            "name_key",
            "cbsa_geoid",
            "cbsa_name",
            "matched_by",
            "classes",
        )
    )


def summarize_coverage(counts: DataFrame) -> DataFrame:
    """Return one row of boundary match counts and rates, for (area, source title) pairs and for patents."""
    pairs = counts.groupBy(
        "cbsa_geoid", "source_title", has_boundary().alias("matched")
    ).agg(F.sum("patent_count").alias("patents"))
    totals = pairs.agg(
        count("*").alias("total_areas"),
        count_if("matched").alias("matched_areas"),
        coalesce(F.sum("patents"), lit(0.0)).alias("total_patents"),
        sum_where(col("matched"), "patents").alias("matched_patents"),
    )
    return totals.select(
        "total_areas",
        "matched_areas",
        try_divide("matched_areas", "total_areas").alias("area_rate"),
        "total_patents",
        "matched_patents",
        try_divide("matched_patents", "total_patents").alias("patent_rate"),
    )


def find_unmatched_areas(counts: DataFrame, summary_size: int = 15) -> DataFrame:
    """Return the areas and titles with no boundary. ``in_summary`` flags the first ``summary_size`` by title."""
    keys = ["source_title", "cbsa_geoid"]
    unmatched = materialize(
        counts.filter(~has_boundary())
        .fillna("", "source_title")
        .groupBy("cbsa_geoid", "source_title")
        .agg(
            count_distinct("class_code").alias("classes"),
            F.sum("patent_count").alias("patent_count"),
        )
    )
    summary = (
        unmatched.select(*keys, lit(True).alias("in_summary"))
        .orderBy(*keys)
        .limit(summary_size)
    )
    return lookup_join(unmatched, summary, keys, "left").fillna({"in_summary": False})


def exact_name_losses(counts: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Return, per class, the areas that would lose rows in an exact name join, and their rank among all areas."""
    names = (
        _explode_aliases(boundaries)
        .select("area_name", lit(True))
        .toDF("source_title", "known")
        .distinct()
    )
    is_unmatched = col("known").isNull()
    areas = (
        lookup_join(counts, names, ["source_title"], "left")
        .groupBy("class_code", "cbsa_geoid")
        .agg(
            bool_or(is_unmatched).alias("has_lost_rows"),
            sum_where(is_unmatched, "patent_count").alias("lost_patents"),
            F.sum("patent_count").alias("total_patents"),
            bool_or(has_boundary()).alias("restored"),
        )
    )
    areas = with_rank(
        areas, ["class_code"], [desc("total_patents"), "cbsa_geoid"], "true_rank"
    )
    return areas.filter("has_lost_rows").drop("has_lost_rows")


def suggest_overrides(crosswalk: DataFrame, boundaries: DataFrame) -> DataFrame:
    """Suggest an area for each title with no name match, by Jaccard similarity with at least two shared words.

    Candidates come from a join on an inverted index of words. The index omits each name's most frequent word,
    usually its state. No match is missed, because at least one of any two shared words is still indexed.
    """
    names = boundaries.select(
        "geoid", "area_name", name_words(col("area_name")).alias("area_words")
    )
    postings = names.withColumn("word", explode("area_words"))
    postings = lookup_join(
        postings, postings.groupBy("word").agg(count("*").alias("names")), ["word"]
    )
    word_index = with_rank(
        postings, ["geoid"], [desc("names"), "word"], "commonness"
    ).filter(col("commonness") > 1)

    titles = crosswalk.filter(col("matched_by") != "name").withColumn(
        "words", name_words(col("source_title"))
    )
    num_shared_words = size(array_intersect("words", "area_words"))
    candidates = (
        lookup_join(titles.withColumn("word", explode("words")), word_index, ["word"])
        .filter(num_shared_words >= 2)
        .withColumn(
            "similarity", num_shared_words / size(array_union("words", "area_words"))
        )
    )
    return top_k(
        candidates, ["id_code", "source_title"], [desc("similarity"), "geoid"], 1
    ).select(
        "id_code",
        "source_title",
        col("geoid").alias("suggested_geoid"),
        col("area_name").alias("suggested_name"),
        "similarity",
        (col("geoid") == col("cbsa_geoid")).alias("agrees"),
    )
