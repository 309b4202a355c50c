SELECT producto, count(*) AS n_sales, sum(iva) AS iva_total, count(*) FILTER (iva > 100) AS n_over_100
FROM (SELECT producto, CASE WHEN isfinite(importe) THEN importe * 0.21 END AS iva FROM ventas)
GROUP BY producto
