SELECT
    run_time, step_h, short_name, level_type, level, lat,
    if(lon >= 180, lon - 360, lon) AS lon,
    run_time + to_hours(step_h) AS valid_time,
    CASE
        WHEN NOT isfinite(value) THEN NULL
        WHEN short_name IN ('t', '2t') THEN value - 273.15
        WHEN short_name = 'prmsl' THEN value / 100
        WHEN short_name = 'z' THEN value / 9.807
        ELSE value
    END AS converted,
    CASE short_name WHEN 't' THEN 'C' WHEN '2t' THEN 'C' WHEN 'prmsl' THEN 'hPa' WHEN 'z' THEN 'm' END AS unit,
    CASE WHEN unit = 'C' THEN converted * 9 / 5 + 32 END AS fahrenheit
FROM (SELECT DISTINCT * FROM forecast_grid)
