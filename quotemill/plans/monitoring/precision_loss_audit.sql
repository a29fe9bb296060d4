-- uses: parsed_messages
SELECT symbol, count(*) AS n_prices, count(*) FILTER (loss > 0) AS n_changed,
       count(*) FILTER (loss >= 0.005) AS n_half_cent, max(loss) AS max_loss
FROM (SELECT *, abs(sent_price - price::DOUBLE) AS loss FROM parsed_messages)
WHERE symbol IS NOT NULL AND isfinite(price) AND price > 0
GROUP BY symbol
