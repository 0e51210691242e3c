SELECT * FROM market_models
