-- uses: site_distances
WITH RECURSIVE links AS MATERIALIZED (
    SELECT site, neighbour FROM site_distances WHERE km <= 1
), reached AS (
    SELECT site, site AS origin FROM links GROUP BY site HAVING min(neighbour) = site
    UNION
    SELECT neighbour, origin FROM reached JOIN links USING (site)
)
SELECT site[1]::INT AS state_code, site[2]::INT AS county_code, site[3] AS site_num, origin[1]::INT AS lead_state_code,
       origin[2]::INT AS lead_county_code, origin[3] AS lead_site_num, count(*) OVER (PARTITION BY origin) AS group_size
FROM (SELECT site, min(origin) AS origin FROM reached GROUP BY site)
