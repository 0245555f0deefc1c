SELECT stop_id, stop_name, TRY_CAST(trim(stop_lat) AS DOUBLE) AS stop_lat, TRY_CAST(trim(stop_lon) AS DOUBLE) AS stop_lon,
       TRY_CAST(trim(location_type) AS INTEGER) AS location_type, parent_station
FROM (SELECT DISTINCT * FROM stops)
