WITH branched AS (
    SELECT here.id AS location_id, here.type_c, here.country_c AS country, here.district_c AS district,
        (SELECT territory_c FROM locations WHERE id = here.sector_c) AS territory,
        CASE
            WHEN country = 'Rwanda' THEN district
            WHEN country IN ('Uganda', 'Kenya') AND trim(here.branch_c, ' ') <> '' THEN trim(here.branch_c, ' ')
            WHEN country = 'Kenya' AND trim(district, ' ') <> '' THEN trim(district, ' ')
        END AS branch
    FROM locations AS here
)
SELECT location_id, country, district, territory, branch,
    if(country = 'Rwanda', territory, branch) AS unit,
    if(country = 'Uganda',
        coalesce(branch, (
            SELECT min(office.branch) FROM branched AS office
            WHERE office.country = 'Uganda' AND office.type_c = 'District' AND office.district = place.district
        ), district),
        district) AS sales_branch
FROM branched AS place
