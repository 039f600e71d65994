"""Aviation and space patents, and their owners, in the nested publication feed."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_or,
    call_function,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    inline,
    lit,
    sort_array,
    when,
)

from inventmap import settings
from inventmap.functions import codes
from inventmap.functions.text import replace_values
from inventmap.operators.concentration import concentration
from inventmap.operators.ranking import latest, top_k
from inventmap.settings import YearRange

ABSENT = "Absent"

_MAX_LONG = 2**63 - 1


def is_domestic_grant() -> Column:
    """Return whether a publication is a granted patent of the configured country."""
    return (col("country_code") == settings.COUNTRY) & (col("grant_date") > 0)


def grant_year() -> Column:
    """Extract the grant year from the first four digits of ``grant_date``."""
    return expr("try_cast(left(string(grant_date), 4) AS int)")


def is_aerospace_grant(years: YearRange) -> Column:
    """Return whether a publication is a domestic grant within ``years`` that has an aerospace CPC code."""
    return (
        is_domestic_grant() & _granted_in(*years) & codes.is_aerospace(col("cpc.code"))
    )


def _granted_in(first_year: int, last_year: int) -> Column:
    """Test if :func:`grant_year` is in range, using raw ``grant_date`` ranges to allow Parquet predicate pushdown.

    There is one range for each possible number of digits after the year, starting with the usual four.
    """
    shifts = sorted(range(16), key=lambda digits: digits != 4)
    bounds = [
        (
            max(first_year, 1000 if shift else 0) * 10**shift,
            (min(last_year, 9999) + 1) * 10**shift - 1,
        )
        for shift in shifts
    ]
    clamped_bounds = (
        (low, min(high, _MAX_LONG)) for low, high in bounds if low <= _MAX_LONG
    )
    return expr(
        " OR ".join(
            f"(grant_date >= {low}L AND grant_date <= {high}L)"
            for low, high in clamped_bounds
        )
    )


def classify(publications: DataFrame, years: YearRange) -> DataFrame:
    """Return aerospace grants with their year, category, owner and aerospace codes. Duplicates are preserved."""
    cpc_codes = col("cpc.code")
    aerospace_codes = F.filter(
        cpc_codes, lambda code: code.startswith(settings.AEROSPACE_PREFIX)
    )
    owner = codes.first_owner(col("assignee_harmonized.name"))
    return publications.filter(is_aerospace_grant(years)).select(
        "publication_number",
        grant_year().alias("grant_year"),
        codes.aerospace_category(codes.is_space(cpc_codes)).alias("category"),
        coalesce(owner, lit(settings.UNASSIGNED)).alias("assignee"),
        sort_array(array_distinct(aerospace_codes)).alias("aerospace_codes"),
    )


def count_patents(classified: DataFrame, *keys: str) -> DataFrame:
    """Count ``patents`` grouped by ``keys``."""
    return classified.groupBy(*keys).agg(count("*").alias("patents"))


def filter_with_owner(df: DataFrame) -> DataFrame:
    """Filter out rows without an owner."""
    return df.filter(col("assignee") != settings.UNASSIGNED)


def national_totals(counts: DataFrame) -> DataFrame:
    """Roll up per-owner counts to national totals by year and category, including unassigned patents."""
    return counts.groupBy("grant_year", "category").agg(
        F.sum("patents").alias("patents")
    )


def company_totals(counts: DataFrame) -> DataFrame:
    """Roll up yearly counts to totals by category and owner, excluding unassigned patents."""
    return (
        filter_with_owner(counts)
        .groupBy("category", "assignee")
        .agg(F.sum("patents").alias("patents"))
    )


def rank_top_owners(totals: DataFrame, k: int) -> DataFrame:
    """Return the top ``k`` owners in each category by patent count."""
    top_owners = top_k(
        totals, ["category"], [desc("patents"), "assignee"], k, "owner_rank"
    )
    return top_owners.select("category", "owner_rank", "assignee", "patents")


def concentration_of_owners(classified: DataFrame) -> DataFrame:
    """Compute assigned patent and owner counts, HHI, top-five share and the top owner per year and category."""
    group_keys = ["grant_year", "category"]
    counts = count_patents(filter_with_owner(classified), *group_keys, "assignee")
    top_owners = top_k(counts, group_keys, [desc("patents"), "assignee"], 1).select(
        *group_keys, col("assignee").alias("top_assignee")
    )
    metrics = concentration(counts, group_keys, "patents").select(
        *group_keys,
        col("total").alias("patents"),
        col("parts").alias("owners"),
        "hhi",
        "top_five_share",
    )
    return metrics.join(top_owners, group_keys)


def subclass_counts(
    publications: DataFrame, subclasses: Mapping[str, tuple[str, str]], years: YearRange
) -> DataFrame:
    """Count domestic grants per year for each of ``subclasses``. A patent counts once in each subclass it has."""
    grants = publications.filter(is_domestic_grant() & grant_year().between(*years))
    matched_subclasses = array_intersect(
        codes.distinct_prefixes(col("cpc.code"), 4), lit(list(subclasses))
    )
    memberships = grants.select(
        grant_year().alias("grant_year"), explode(matched_subclasses).alias("subclass")
    )
    subclass = col("subclass")
    return count_patents(memberships, "grant_year", "subclass").select(
        "grant_year",
        "subclass",
        replace_values(
            subclass, {code: label for code, (label, _) in subclasses.items()}
        ).alias("subclass_label"),
        replace_values(
            subclass, {code: category for code, (_, category) in subclasses.items()}
        ).alias("category"),
        "patents",
    )


def estimate_frequent_owners(publications: DataFrame, min_share: float) -> DataFrame:
    """Find owners with at least ``min_share`` of a subsection's assigned grants worldwide, with approximate counts.

    Tasks shuffle one frequent-items sketch per subsection instead of the long tail of owners. The estimation
    error is under an eighth of ``min_share``, so a threshold of 0.75 * ``min_share`` keeps every owner with
    at least that share and none with less than half of it.
    """
    if not 0.001 <= min_share <= 1:
        raise ValueError(f"The share {min_share} must be from 0.001 to 1")
    grants = publications.filter(col("grant_date") > 0).select(
        codes.first_owner(col("assignee_harmonized.name")).alias("assignee"), "cpc"
    )
    memberships = filter_with_owner(grants).withColumn(
        "subsection", explode(codes.distinct_prefixes(col("cpc.code"), 3))
    )
    k = lit(int(2 / min_share))
    max_items_tracked = lit(int(32 / min_share))
    estimates = memberships.groupBy("subsection").agg(
        call_function("approx_top_k", col("assignee"), k, max_items_tracked).alias(
            "owners"
        ),
        count("*").alias("subsection_rows"),
    )
    owners = estimates.select(
        "subsection", inline("owners").alias("assignee", "patents"), "subsection_rows"
    )
    return owners.filter(col("patents") >= 0.75 * min_share * col("subsection_rows"))


def current_versions(deliveries: DataFrame) -> DataFrame:
    """Deduplicate publications, keeping the latest version of each by ``loaded_at``."""
    return latest(deliveries, ["publication_number"], "loaded_at")


def patent_owners(publications: DataFrame) -> DataFrame:
    """Return the ``assignee`` from each patent_id's latest granted publication, omitting patents where it is null."""
    grants = publications.filter(is_domestic_grant()).select(
        codes.patent_of(col("publication_number")).alias("patent_id"),
        codes.first_owner(col("assignee_harmonized.name")).alias("assignee"),
        "loaded_at",
        "publication_number",
    )
    latest_grants = latest(
        grants.dropna(subset="patent_id"),
        ["patent_id"],
        "loaded_at",
        "publication_number",
    )
    return latest_grants.select("patent_id", "assignee").dropna()


def categories_by_source(publications: DataFrame, code_rows: DataFrame) -> DataFrame:
    """Return each patent's nested_category (feed) and flat_category (code table), or 'Absent' if not in that source."""
    cpc_codes = col("cpc.code")
    versions = publications.select(
        "publication_number",
        "loaded_at",
        is_domestic_grant().alias("granted"),
        codes.is_aerospace(cpc_codes).alias("nested_aerospace"),
        codes.is_space(cpc_codes).alias("nested_space"),
    )
    nested_flags = (
        current_versions(versions)
        .filter("granted")
        .select(
            codes.patent_of(col("publication_number")).alias("patent_id"),
            "nested_aerospace",
            "nested_space",
        )
    )
    flat_flags = code_rows.select(
        "patent_id",
        codes.is_aerospace_row().alias("flat_aerospace"),
        codes.is_space_row().alias("flat_space"),
    )

    def derive_category(source: str) -> Column:
        is_aerospace = bool_or(f"{source}_aerospace")
        is_space = bool_or(f"{source}_space")
        category = when(is_aerospace, codes.aerospace_category(is_space)).when(
            ~is_aerospace, settings.OTHER
        )
        return category.otherwise(ABSENT).alias(f"{source}_category")

    combined = nested_flags.dropna(subset="patent_id").unionByName(
        flat_flags, allowMissingColumns=True
    )
    return combined.groupBy("patent_id").agg(
        derive_category("nested"), derive_category("flat")
    )
