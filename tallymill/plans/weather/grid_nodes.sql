WITH grid_rows AS (
    SELECT grid_name, hundredths, n_lon, unnest(range(n_lat)) AS lat_idx
    FROM (VALUES ('quarter', 25, 39, 61), ('tenth', 10, 96, 151)) AS grids (grid_name, hundredths, n_lat, n_lon)
), nodes AS (
    SELECT
        grid_name,
        lat_idx::INT AS lat_idx,
        lon_idx::INT AS lon_idx,
        (3500 + lat_idx * hundredths) / 100 AS lat,
        (lon_idx * hundredths - 1000) / 100 AS lon
    FROM (SELECT *, unnest(range(n_lon)) AS lon_idx FROM grid_rows)
)
SELECT *, EXISTS (
    SELECT 1 FROM forecast_grid AS grid
    WHERE grid.lat = nodes.lat AND grid.lon = if(nodes.lon < 0, nodes.lon + 360, nodes.lon)
) AS in_archive
FROM nodes
