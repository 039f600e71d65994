-- Casts a ray northwards from every point, and counts the edges of each area that it crosses.
WITH rings AS (
    SELECT geoid, area_name, unnest(flatten(polygons)) AS ring FROM area_boundaries
), edges AS (
    SELECT geoid, area_name, a.x AS x1, a.y AS y1, b.x AS x2, b.y AS y2,
        least(a.x, b.x) AS west, greatest(a.x, b.x) AS east
    FROM (SELECT geoid, area_name, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)
), met AS (
    SELECT *, (x2 - x1) * (latitude - y1) - (y2 - y1) * (longitude - x1) AS side
    FROM locations JOIN edges ON longitude >= west AND longitude <= east
    WHERE latitude <= greatest(y1, y2)
)
SELECT location_id, geoid, area_name
FROM met
GROUP BY 1, 2, 3
HAVING count(*) FILTER (longitude < east AND side * (x2 - x1) < 0) % 2 = 1
    AND NOT bool_or(side = 0 AND latitude >= least(y1, y2))
