SELECT market, date, gsci_close, flat_close, fetched_at FROM closes
