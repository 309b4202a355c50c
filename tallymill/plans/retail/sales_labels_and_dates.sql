SELECT
    venta_id,
    CASE WHEN regexp_full_match(fecha, '\d{4}-\d\d-\d\d') AND fecha >= '0001' THEN TRY_CAST(fecha AS DATE) END
        AS sale_date,
    upper(replace(producto, 'ß', 'ss')) AS product_upper,
    length(producto)::INT AS product_length,
    'Cliente_' || cliente_id AS client_label,
    CASE pais
        WHEN 'ES' THEN 'Spain' WHEN 'FR' THEN 'France' WHEN 'DE' THEN 'Germany'
        WHEN 'IT' THEN 'Italy' WHEN 'PT' THEN 'Portugal'
    END AS country_name
FROM ventas
