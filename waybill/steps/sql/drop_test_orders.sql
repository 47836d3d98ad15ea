SELECT * FROM orders_landed WHERE lower(trim(status, ' ')) <> 'test'
