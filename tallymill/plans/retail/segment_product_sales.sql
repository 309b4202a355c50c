WITH totals AS (
    SELECT producto, count(*) AS num_ventas, sum(cents) AS cents, count(cents) AS n
    FROM (
        SELECT producto, CASE WHEN isfinite(importe) THEN (importe::VARCHAR::DECIMAL(30, 2) * 100)::HUGEINT END AS cents
        FROM ventas JOIN clientes USING (cliente_id)
        WHERE pais = 'ES' AND tipo = 'premium'
    )
    GROUP BY producto
)
SELECT producto, num_ventas, cents / 100 AS total, sign(cents) * ((2 * abs(cents) + n) // (2 * n)) / 100 AS media
FROM totals
ORDER BY total DESC
