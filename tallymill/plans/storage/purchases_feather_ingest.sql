SELECT purchase_id, price, quantity FROM purchases
