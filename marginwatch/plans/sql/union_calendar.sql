SELECT DISTINCT market, date FROM closes
