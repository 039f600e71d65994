-- uses: area_year_sums
SELECT *, area_share / nullif(nation_share, 0) AS quotient
FROM (
    SELECT *,
        patent_count / nullif(sum(patent_count) OVER (PARTITION BY cbsa_geoid, grant_year), 0) AS area_share,
        sum(patent_count) OVER (PARTITION BY class_code, grant_year)
            / nullif(sum(patent_count) OVER (PARTITION BY grant_year), 0) AS nation_share
    FROM area_year_sums
)
