SELECT s.store_id,
       row_number() OVER (ORDER BY s.store_id) AS location_key,
       s.name AS store_name, s.address, s.postal_code, z.district,
       coalesce(z.city, s.city, 'Madrid') AS city,
       z.area_type, z.zone_orientation, s.latitude, s.longitude, s.opened_date
FROM src_store s
LEFT JOIN (
    SELECT DISTINCT ON (postal_code) *
    FROM src_city_zone
    ORDER BY postal_code, district NULLS LAST, city NULLS LAST, area_type NULLS LAST, zone_orientation NULLS LAST
) z USING (postal_code)
WHERE s.name IS NOT NULL
