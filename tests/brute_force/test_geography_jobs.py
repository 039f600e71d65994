"""Test the geometry jobs and boundary readers on the full input tables."""

import json
import math
import struct
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from inventmap.plans.attribution.audits import boundary_revision_flows
from inventmap.plans.geography import shapes
from inventmap.plans.geography.boundary_files import read_geojson, read_shapefiles
from inventmap.plans.reports.rebasing import rebase_report_counts
from tests.brute_force import planar, report_pages, unions
from tests.support import assert_same_rows, input_rows, records, run_sql, sorted_tuples


@pytest.fixture(scope="module")
def areas(data_dir):
    return {
        area["geoid"]: planar.shape(area["polygons"])
        for area in input_rows(data_dir, "area_boundaries")
    }


@pytest.fixture(scope="module")
def files(data_dir):
    return {
        file["file_path"]: file["file_bytes"]
        for file in input_rows(data_dir, "source_files")
    }


def vertex_budget(geometries) -> float:
    rings = (ring for shape in geometries for polygon in shape for ring in polygon)
    return 1.1 * sum(max(len(planar.douglas_peucker(ring, 0.01)), 4) for ring in rings)


def test_simplify_boundaries(spark, data_dir, areas):
    rows = records(shapes.simplify_boundaries(spark, data_dir))
    assert sorted(row["geoid"] for row in rows) == sorted(areas)
    for row in rows:
        original, simplified = areas[row["geoid"]], planar.shape(row["polygons"])
        planar.assert_valid_simplification(original, simplified, 0.01)
        vertex_counts = [
            sum(len(ring) for polygon in shape for ring in polygon)
            for shape in (original, simplified)
        ]
        assert [row["vertices_before"], row["vertices_after"]] == vertex_counts
    assert sum(row["vertices_after"] for row in rows) <= vertex_budget(areas.values())


def test_area_centroids(spark, data_dir, areas):
    rows = records(shapes.area_centroids(spark, data_dir))
    assert sorted(row["geoid"] for row in rows) == sorted(areas)
    for row in rows:
        x, y, area_km2 = planar.projected_centroid(areas[row["geoid"]])
        assert math.dist(planar.albers(row["lon"], row["lat"]), (x, y)) < 0.001
        assert row["area_km2"] == pytest.approx(area_km2, rel=1e-9)


def test_project_equal_area(spark, data_dir):
    expected = []
    for location in input_rows(data_dir, "locations"):
        point = (location["longitude"], location["latitude"])
        is_valid = None not in point and abs(point[0]) <= 180 and abs(point[1]) <= 90
        expected.append(
            (
                location["location_id"],
                *((*planar.albers(*point), *point) if is_valid else [None] * 4),
            )
        )
    assert_same_rows(
        shapes.project_equal_area(spark, data_dir), expected, tolerance=1e-6
    )


def test_build_map_layer(spark, data_dir, areas):
    core_geoids = {
        row["cbsa_geoid"]
        for row in input_rows(data_dir, "area_panel")
        if row["class_code"] == "244"
    }
    rows = records(shapes.build_map_layer(spark, data_dir))
    assert sorted(row["geoid"] for row in rows) == sorted(core_geoids & set(areas))
    vertex_count = 0
    for row in rows:
        geometry = json.loads(row["geometry_json"])
        polygons = (
            [geometry["coordinates"]]
            if geometry["type"] == "Polygon"
            else geometry["coordinates"]
        )
        simplified = [
            [list(map(tuple, ring)) for ring in polygon] for polygon in polygons
        ]
        planar.assert_valid_simplification(areas[row["geoid"]], simplified, 0.01)
        assert (
            math.dist(
                planar.albers(row["lon"], row["lat"]),
                planar.projected_centroid(simplified)[:2],
            )
            < 0.001
        )
        vertex_count += sum(len(ring) for polygon in simplified for ring in polygon)
    assert vertex_count <= vertex_budget(areas[row["geoid"]] for row in rows)


def test_read_geojson(spark, data_dir, files, warehouse):
    expected, unreadable = [], []
    for path in (path for path in files if path.endswith(".geojson")):
        try:
            features = json.loads(files[path])["features"]
        except ValueError:
            unreadable.append((path,))
            continue
        for feature_no, feature in enumerate(features, 1):
            geometry_type, coordinates = map(
                (feature["geometry"] or {}).get, ("type", "coordinates")
            )
            parts = {"Polygon": [coordinates], "MultiPolygon": coordinates}.get(
                geometry_type
            )
            polygons = parts and [
                [[{"x": x, "y": y} for x, y in ring] for ring in part] for part in parts
            ]
            expected.append(
                (
                    path,
                    feature_no,
                    *map(feature["properties"].get, ("GEOID", "NAME")),
                    polygons,
                )
            )
    assert_same_rows(read_geojson(spark, data_dir, warehouse.root), expected)
    assert sorted_tuples(warehouse.read("unreadable_layers")) == sorted(unreadable)


def test_read_shapefiles(spark, data_dir, files):
    """Locate each record through the .shx index and check the parsed values against its raw bytes."""
    rows = {
        (row["file_path"], row["record_no"]): row
        for row in records(read_shapefiles(spark, data_dir))
    }
    for stem in (
        path[:-4]
        for path in files
        if path.endswith(".shp") and f"{path[:-4]}.dbf" in files
    ):
        dbf_bytes = files[f"{stem}.dbf"]
        encoding = files.get(f"{stem}.cpg", b"latin-1").decode()
        header_size, record_size = struct.unpack_from("<HH", dbf_bytes, 8)
        for index, (offset, length_words) in enumerate(
            struct.iter_unpack(">ii", files[f"{stem}.shx"][100:])
        ):
            attributes = dbf_bytes[header_size + index * record_size :][
                :record_size
            ].decode(encoding)
            if attributes[0] == "*":
                continue
            row = rows.pop((f"{stem}.shp", index + 1))
            assert (row["geoid"], row["area_name"]) == (
                attributes[1:6].strip().zfill(5),
                attributes[6:-2].rstrip(),
            )
            record = files[f"{stem}.shp"][2 * offset + 8 :][: 2 * length_words]
            assert (row["polygons"] is None) == (record == bytes(4))
            polygons = planar.shape(row["polygons"] or [])
            assert sum(
                len(ring) for polygon in polygons for ring in polygon
            ) == int.from_bytes(record[40:44], "little")
            for shell, *holes in polygons:
                assert all(
                    b"".join(struct.pack("<dd", *point) for point in ring) in record
                    for ring in (shell, *holes)
                )
                assert (
                    sum(planar.cross(shell[0], a, b) for a, b in zip(shell, shell[1:]))
                    < 0
                )
                assert all(planar.encloses(shell, hole[0]) for hole in holes)
    assert not rows


@pytest.fixture(scope="module")
def flows(spark, data_dir):
    inventor_counts = Counter(
        row["location_id"] for row in input_rows(data_dir, "patent_inventors")
    )
    us_locations = (
        location
        for location in input_rows(data_dir, "locations")
        if location["country"] == "US"
    )
    points = {
        location["location_id"]: (location["longitude"], location["latitude"])
        for location in us_locations
    }
    points = {
        key: point
        for key, point in points.items()
        if None not in point and inventor_counts[key]
    }
    new_geoids_by_location = defaultdict(list)
    locations_by_old_geoid = defaultdict(set)
    for location_id, geoid, _ in sorted_tuples(run_sql(data_dir, "locate_points")):
        new_geoids_by_location[location_id].append(geoid)
    for area in (
        area for area in records(read_shapefiles(spark, data_dir)) if area["polygons"]
    ):
        shape = planar.shape(area["polygons"])
        (west, *_, east), (south, *_, north) = map(
            sorted, zip(*(point for shell, *_ in shape for point in shell))
        )
        in_bbox = (
            key
            for key, (x, y) in points.items()
            if west < x < east and south < y < north
        )
        locations_by_old_geoid[area["geoid"]].update(
            key for key in in_bbox if planar.strictly_inside(shape, points[key])
        )

    expected = []
    for old_geoid, location_ids in locations_by_old_geoid.items():
        targets = (
            (new_geoids_by_location[key] or ["(none)"], inventor_counts[key])
            for key in location_ids
        )
        counts = sum(
            (
                Counter(dict.fromkeys(geoids, weight / len(geoids)))
                for geoids, weight in targets
            ),
            Counter(),
        )
        expected += [
            (old_geoid, new_geoid, count, count / counts.total())
            for new_geoid, count in counts.items()
        ]
    return expected


def test_boundary_revision_flows(spark, data_dir, flows):
    assert_same_rows(boundary_revision_flows(spark, data_dir), flows)


def test_rebase_report_counts(spark, data_dir, flows):
    shares = defaultdict(dict)
    totals = defaultdict(lambda: np.zeros(3))
    for old_geoid, new_geoid, _, share in flows:
        shares[old_geoid][new_geoid] = share
    for row in report_pages.counts(data_dir):
        targets = shares[row.id_code[-5:].zfill(5)]
        totals[row.class_code, row.year, row.geoid] += row.patents * np.array(
            [not targets, not targets, 1]
        )
        for new_geoid, share in targets.items():
            totals[row.class_code, row.year, new_geoid][0] += row.patents * share
    assert_same_rows(
        rebase_report_counts(spark, data_dir),
        [(*key, *sums.tolist()) for key, sums in totals.items()],
    )


def test_dissolve_combined_areas(spark, data_dir, areas):
    members = defaultdict(list)
    for area in input_rows(data_dir, "area_boundaries"):
        members[area["csafp"]].append(areas[area["geoid"]])
    rows = records(shapes.dissolve_combined_areas(spark, data_dir))
    assert sorted(row["csafp"] for row in rows) == sorted(members.keys() - {None})
    for row in rows:
        dissolved, member_shapes = planar.shape(row["polygons"]), members[row["csafp"]]
        unions.assert_is_union(member_shapes, dissolved)
        counts = (
            len(member_shapes),
            len(dissolved),
            sum(len(holes) for _, *holes in dissolved),
        )
        assert (row["members"], row["polygon_count"], row["hole_count"]) == counts
        actual = *planar.albers(row["lon"], row["lat"]), row["area_km2"]
        assert actual == pytest.approx(
            planar.projected_centroid(dissolved), rel=1e-9, abs=0.001
        )


def test_neighbour_clustering(spark, data_dir, areas):
    bboxes = {
        key: planar.bounds([point for shell, *_ in shape for point in shell])
        for key, shape in areas.items()
    }
    candidate_pairs = (
        pair
        for pair in combinations(areas, 2)
        if planar.boxes_intersect(*map(bboxes.get, pair))
    )
    pairs = [
        (a, b)
        for a, b in candidate_pairs
        if planar.shapes_intersect(areas[a], areas[b])
    ]
    index = {key: i for i, key in enumerate({key for pair in pairs for key in pair})}
    adjacency = np.zeros((len(index), len(index)))
    for a, b in pairs:
        adjacency[index[a], index[b]] = adjacency[index[b], index[a]] = 1

    counts = defaultdict(lambda: np.zeros(len(index) + 1))
    for row in input_rows(data_dir, "area_panel"):
        counts[row["class_code"], row["grant_year"]][
            index.get(row["cbsa_geoid"], -1)
        ] += row["patent_count"]
    expected = []
    for key, (*values, _) in counts.items():
        active = np.greater(values, 0)
        z = values - np.mean(values)
        morans_i = (
            float(z @ (adjacency @ z / adjacency.sum(axis=1)) / (z @ z))
            if len(set(values)) > 1
            else None
        )
        expected.append(
            (*key, int(active.sum()), int(active @ adjacency @ active) // 2, morans_i)
        )
    assert_same_rows(shapes.neighbour_clustering(spark, data_dir), expected)
