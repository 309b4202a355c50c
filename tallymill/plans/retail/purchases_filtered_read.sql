SELECT purchase_id, category, price, quantity, price * quantity AS revenue
FROM purchases
WHERE country = 'Spain'
    AND isfinite(price) AND price > 100
    AND quantity <= 50
    AND category IN ('Electronics', 'Clothing', 'Home')
