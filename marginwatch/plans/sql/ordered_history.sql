SELECT row_number() OVER (ORDER BY date, market, contract) AS seq, market, tier, date, contract, row_number() OVER (PARTITION BY market, tier ORDER BY date) AS contract_seq FROM stored
