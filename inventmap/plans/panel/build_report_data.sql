-- uses: load_warehouse_metrics, top_areas_by_metric, national_trend, concentration_trend, rank_mobility
-- uses: growth_extremes, shift_share, category_trend, top_owners, recent_category_maps
SELECT 'map' AS report_section, grant_year, NULL::VARCHAR AS category, cbsa_name AS label,
    'patent_count' AS measure_name, patent_count AS amount
FROM load_warehouse_metrics WHERE class_code = '244'
UNION ALL
SELECT 'intensity', grant_year, NULL, cbsa_name, 'per_100k', per_100k
FROM load_warehouse_metrics
WHERE class_code = '244' AND per_100k IS NOT NULL
    AND grant_year = (SELECT max(grant_year) FROM area_panel WHERE class_code = '244')
UNION ALL
SELECT 'leaders', grant_year, NULL, cbsa_name, 'metric_value', metric_value
FROM top_areas_by_metric WHERE class_code = '244' AND grant_year = 2012 AND metric = 'patent_count'
UNION ALL
SELECT 'trend', grant_year, NULL, NULL, 'patent_count', patent_count FROM national_trend WHERE class_code = '244'
UNION ALL
SELECT 'concentration', grant_year, NULL, NULL, unnest(['hhi', 'top_five_share']), unnest([hhi, top_five_share])
FROM concentration_trend WHERE class_code = '244'
UNION ALL
SELECT 'mobility', grant_year, NULL, cbsa_name, 'year_rank', year_rank FROM rank_mobility WHERE class_code = '244'
UNION ALL
SELECT 'growth', NULL, NULL, cbsa_name, 'cagr_pct', cagr_pct FROM growth_extremes WHERE class_code = '244'
UNION ALL
SELECT 'shift', NULL, NULL, cbsa_name,
    unnest(['national_growth', 'industry_mix', 'competitive_shift', 'actual_change']),
    unnest([national_growth, industry_mix, competitive_shift, actual_change])
FROM shift_share
UNION ALL
SELECT 'categories', grant_year, category, NULL, 'patents', patents FROM category_trend
UNION ALL
SELECT 'companies', NULL, category, assignee, 'patents', patents FROM top_owners
UNION ALL
SELECT 'recent', grant_year, category, cbsa_name, 'patent_count', patent_count
FROM recent_category_maps WHERE category <> 'Aviation'
