"""K-means clustering of areas by technology profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StringIndexer
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    substring_index,
    to_json,
    when,
)
from pyspark.sql.types import StructField, StructType

from inventmap.operators.joins import lookup_join
from inventmap.runtime import materialize

_MAX_ATTEMPTS = 20
_MIN_TASKS, _AREAS_PER_TASK = 4, 10_000


def technology_profiles(panel: DataFrame) -> DataFrame:
    """Compute each area's total_patents and the ``share`` of each main_class in which it has patents."""
    main_class = substring_index("class_code", ".", 1).alias("main_class")
    class_totals = (
        panel.filter(col("patent_count") > 0)
        .groupBy("cbsa_geoid", main_class)
        .agg(F.sum("patent_count").alias("patents"))
    )
    area_totals = class_totals.groupBy("cbsa_geoid").agg(
        F.sum("patents").alias("total_patents")
    )
    return lookup_join(class_totals, area_totals, ["cbsa_geoid"]).select(
        "cbsa_geoid",
        "total_patents",
        "main_class",
        (col("patents") / col("total_patents")).alias("share"),
    )


def cluster_areas(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Return each area's cluster_id (the smallest cbsa_geoid in its cluster) and its distance to the centroid.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles = materialize(profiles)
    members = lookup_join(
        profiles, _assign_clusters(profiles, num_clusters), ["cbsa_geoid"]
    )
    sizes = members.groupBy("cluster").agg(
        count_distinct("cbsa_geoid").alias("areas"),
        F.min("cbsa_geoid").alias("cluster_id"),
    )
    centroids = lookup_join(
        members.groupBy("cluster", "main_class").agg(F.sum("share").alias("sum")),
        sizes,
        ["cluster"],
    )
    centroids = centroids.select(
        "cluster",
        "cluster_id",
        "main_class",
        (col("sum") / col("areas")).alias("centre"),
    )
    sq_norms = centroids.groupBy("cluster").agg(
        F.sum(F.pow("centre", 2)).alias("squares"), count("*").alias("classes")
    )

    # Profiles are sparse: each class missing from an area contributes the square of the centroid's share.
    missing_terms = when(
        count("*") < F.max("classes"), F.max("squares") - F.sum(F.pow("centre", 2))
    )
    distance = sqrt(
        F.sum(F.pow(col("share") - col("centre"), 2))
        + greatest(missing_terms, lit(0.0))
    )
    return (
        lookup_join(
            members,
            lookup_join(centroids, sq_norms, ["cluster"]),
            ["cluster", "main_class"],
        )
        .groupBy("cbsa_geoid", "total_patents", "cluster_id")
        .agg(distance.alias("centre_distance"))
    )


def _assign_clusters(profiles: DataFrame, num_clusters: int) -> DataFrame:
    """Run k-means to convergence and return each area's ``cluster`` label."""
    single_cluster = (
        profiles.select("cbsa_geoid").distinct().withColumn("cluster", lit(0))
    )
    if profiles.isEmpty():
        return single_cluster
    vectors = materialize(_build_feature_vectors(profiles))
    num_areas, num_distinct = vectors.agg(
        count("*"), count_distinct("features")
    ).first()
    num_clusters = min(num_clusters, num_distinct)
    if num_clusters == 1:
        return materialize(single_cluster)

    # MLlib samples initial centroids by position, so reproducibility needs deterministic partitioning and row order.
    train_df = vectors.repartition(
        _MIN_TASKS + num_areas // _AREAS_PER_TASK, "cbsa_geoid"
    ).sortWithinPartitions("cbsa_geoid")
    kmeans = KMeans(k=num_clusters, maxIter=1000, tol=1e-9, predictionCol="cluster")
    for attempt in range(_MAX_ATTEMPTS):
        model = kmeans.setSeed(attempt).setInitSteps(2 + attempt).fit(train_df)
        if min(model.summary.clusterSizes) > 0:
            return materialize(model.transform(vectors).select("cbsa_geoid", "cluster"))
    raise RuntimeError(
        f"Found no division into {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )


def _build_feature_vectors(profiles: DataFrame) -> DataFrame:
    indexer = StringIndexer(
        inputCol="main_class", outputCol="index", stringOrderType="alphabetAsc"
    ).fit(profiles)
    entries = sort_array(
        collect_list(struct(col("index").cast("int").alias("index"), "share"))
    )
    sparse = struct(
        lit(0).alias("type"),
        lit(len(indexer.labelsArray[0])).alias("size"),
        entries["index"].alias("indices"),
        entries["share"].alias("values"),
    )
    # Spark has no built-in function to create a sparse vector, but it can deserialize one from JSON.
    parsed = from_json(
        to_json(struct(sparse.alias("vector"))),
        StructType([StructField("vector", VectorUDT())]),
    )
    return (
        indexer.transform(profiles)
        .groupBy("cbsa_geoid")
        .agg(parsed["vector"].alias("features"))
    )
