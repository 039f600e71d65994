"""Compute the surface area and centroid of boundary polygons."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, posexplode, signum, try_divide, when

from inventmap.functions.projection import unproject, project
from inventmap.operators.boundary_grid import ring_edges


def compute_centroids(boundaries: DataFrame) -> DataFrame:
    """Return geoid, centroid lon and lat, and area_km2 per shape, in the equal-area projection and excluding holes.

    Uses the shoelace formula, summing the signed triangles formed by each edge and the shape's first vertex.
    Measuring from that vertex instead of the distant origin preserves precision for small shapes.
    """
    first_vertex = get(get(get("polygons", 0), 0), 0)
    anchor_x, anchor_y = project(first_vertex.x, first_vertex.y)
    shapes = boundaries.select(
        "geoid", anchor_x.alias("anchor_x"), anchor_y.alias("anchor_y"), "polygons"
    )
    shape_keys = ["geoid", "anchor_x", "anchor_y"]
    rings = shapes.select(
        *shape_keys, posexplode("polygons").alias("polygon_no", "rings")
    ).select(*shape_keys, "polygon_no", posexplode("rings").alias("ring_no", "ring"))

    vertex_offsets = {}
    for endpoint in ("a", "b"):
        x, y = project(col(endpoint).x, col(endpoint).y)
        vertex_offsets |= {
            f"{endpoint}x": x - col("anchor_x"),
            f"{endpoint}y": y - col("anchor_y"),
        }
    ax, ay, bx, by = map(col, vertex_offsets)
    triangle_area = (ax * by - bx * ay) / 2
    ring_sums = (
        ring_edges(rings)
        .withColumns(vertex_offsets)
        .groupBy(*shape_keys, "polygon_no", "ring_no")
        .agg(
            F.sum(triangle_area).alias("area"),
            F.sum(triangle_area * (ax + bx) / 3).alias("moment_x"),
            F.sum(triangle_area * (ay + by) / 3).alias("moment_y"),
        )
    )

    # Add exterior rings and subtract holes, regardless of winding order.
    sign = signum("area") * when(col("ring_no") == 0, 1).otherwise(-1)
    area = F.sum(sign * col("area"))
    centroids = ring_sums.groupBy(*shape_keys).agg(
        (col("anchor_x") + try_divide(F.sum(sign * col("moment_x")), area)).alias("x"),
        (col("anchor_y") + try_divide(F.sum(sign * col("moment_y")), area)).alias("y"),
        (area / 1e6).alias("area_km2"),
    )
    lon, lat = unproject(col("x"), col("y"))
    return centroids.select("geoid", lon.alias("lon"), lat.alias("lat"), "area_km2")
