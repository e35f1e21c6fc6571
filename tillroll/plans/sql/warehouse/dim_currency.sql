SELECT * FROM currency_dim
