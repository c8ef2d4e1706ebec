SELECT facility_id, latitude, longitude, min(box.region) AS region
FROM geocode_facilities
LEFT JOIN region_boxes AS box
    ON lat_min <= latitude AND latitude < lat_max AND lon_min <= longitude AND longitude < lon_max
GROUP BY ALL
