SELECT pais, count(*) AS n_sales, sum(importe) FILTER (isfinite(importe)) AS total FROM ventas GROUP BY pais
