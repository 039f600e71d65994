WITH cells AS (
    SELECT cbsa_geoid, class_code, y::INTEGER AS step,
        sum(if(grant_year = y - 1, patent_count, 0)) AS s, sum(if(grant_year = y, patent_count, 0)) AS e
    FROM area_panel JOIN range(2001, 2016) AS years(y) ON grant_year BETWEEN y - 1 AND y
    GROUP BY 1, 2, 3
), rated AS (
    SELECT *, sum(e) OVER nation / nullif(sum(s) OVER nation, 0) - 1 AS g,
        sum(e) OVER industry / nullif(sum(s) OVER industry, 0) - 1 AS gi
    FROM cells
    WINDOW nation AS (PARTITION BY step), industry AS (PARTITION BY step, class_code)
)
SELECT cbsa_geoid, step AS grant_year,
    round_even(sum(if(s > 0, s * g, 0)) * 1e6, 0) / 1e6 + 0.0 AS national_growth,
    round_even(sum(if(s > 0, s * (gi - g), 0)) * 1e6, 0) / 1e6 + 0.0 AS industry_mix,
    round_even(sum(if(s > 0, e - s - s * gi, 0)) * 1e6, 0) / 1e6 + 0.0 AS competitive_shift,
    round_even(sum(if(s > 0, 0, e)) * 1e6, 0) / 1e6 AS residual,
    round_even((sum(e) - sum(s)) * 1e6, 0) / 1e6 + 0.0 AS actual_change
FROM rated
GROUP BY 1, 2
