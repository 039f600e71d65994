-- uses: all_technology_panel
WITH cells AS (
    SELECT cbsa_geoid, subsection_id,
        sum(if(grant_year = 2016, patent_count, 0)) AS s, sum(if(grant_year = 2024, patent_count, 0)) AS e
    FROM all_technology_panel
    WHERE grant_year IN (2016, 2024)
    GROUP BY 1, 2
), rated AS (
    SELECT *, sum(e) OVER () / nullif(sum(s) OVER (), 0) - 1 AS g,
        sum(e) OVER (PARTITION BY subsection_id) / nullif(sum(s) OVER (PARTITION BY subsection_id), 0) - 1 AS gi
    FROM cells
)
SELECT cbsa_geoid, round(sum(s), 6) AS start_count, round(sum(e), 6) AS end_count,
    round(sum(if(s > 0, s * g, 0)), 6) + 0.0 AS national_growth,
    round(sum(if(s > 0, s * (gi - g), 0)), 6) + 0.0 AS industry_mix,
    round(sum(if(s > 0, e - s - s * gi, 0)), 6) + 0.0 AS competitive_shift,
    round(sum(if(s > 0, 0, e)), 6) AS residual
FROM rated
GROUP BY 1
