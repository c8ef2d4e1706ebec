SELECT avg(latitude) AS center_latitude, avg(longitude) AS center_longitude
FROM shortlist
