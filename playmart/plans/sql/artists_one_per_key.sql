SELECT *, count(*) OVER (PARTITION BY artist_id) AS variants
FROM ${build_artists}
QUALIFY row_number() OVER (
    PARTITION BY artist_id
    ORDER BY name, location NULLS LAST, latitude NULLS LAST, longitude NULLS LAST
) = 1
