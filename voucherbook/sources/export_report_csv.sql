SELECT * FROM shop
