SELECT * FROM index_returns
