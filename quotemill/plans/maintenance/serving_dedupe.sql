SELECT symbol, price, high, low, open, make_timestamp(epoch_us(timestamp)) AS timestamp,
       count(*) AS n_copies
FROM served_quotes GROUP BY ALL
