SELECT
    cliente_id,
    edad,
    CASE WHEN edad IS NULL THEN 'unknown' WHEN edad < 18 THEN 'child' WHEN edad < 65 THEN 'adult' ELSE 'senior' END
        AS age_class
FROM clientes
