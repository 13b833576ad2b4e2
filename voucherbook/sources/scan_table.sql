SELECT * FROM sku
