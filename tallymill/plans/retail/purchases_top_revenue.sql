SELECT row_number() OVER (ORDER BY revenue DESC, purchase_id)::INT AS place, purchase_id, category, revenue
FROM (SELECT *, price * quantity AS revenue FROM purchases WHERE isfinite(price) AND quantity IS NOT NULL)
QUALIFY place <= 5
