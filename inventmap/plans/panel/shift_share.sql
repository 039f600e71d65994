WITH cells AS (
    SELECT cbsa_geoid, cbsa_name, class_label,
        sum(if(grant_year = 2000, patent_count, 0)) AS s, sum(if(grant_year = 2015, patent_count, 0)) AS e
    FROM area_panel
    WHERE grant_year IN (2000, 2015) AND cbsa_name IS NOT NULL
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *, sum(e) OVER () / nullif(sum(s) OVER (), 0) - 1 AS g,
        sum(e) OVER (PARTITION BY class_label) / nullif(sum(s) OVER (PARTITION BY class_label), 0) - 1 AS gi
    FROM cells
)
SELECT cbsa_geoid, cbsa_name, sum(s) AS start_count, sum(e) AS end_count,
    round_even(sum(if(s > 0, s * g, 0)) * 10, 0) / 10 + 0.0 AS national_growth,
    round_even(sum(if(s > 0, s * (gi - g), 0)) * 10, 0) / 10 + 0.0 AS industry_mix,
    round_even(sum(if(s > 0, e - s - s * gi, 0)) * 10, 0) / 10 + 0.0 AS competitive_shift,
    round_even(sum(if(s > 0, 0, e)) * 10, 0) / 10 AS residual,
    round_even((sum(e) - sum(s)) * 10, 0) / 10 + 0.0 AS actual_change
FROM rated
GROUP BY 1, 2
ORDER BY end_count DESC, cbsa_geoid, cbsa_name
LIMIT 12
