SELECT * FROM channel_dim
