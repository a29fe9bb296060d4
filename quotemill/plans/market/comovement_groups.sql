-- uses: close_returns, correlated_pairs
WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([symbol_a, symbol_b]) AS near, unnest([symbol_b, symbol_a]) AS far
    FROM correlated_pairs
),
reachable AS (
    SELECT symbol, symbol AS other FROM close_returns GROUP BY symbol HAVING count(*) >= 30
    UNION
    SELECT symbol, far FROM reachable JOIN links ON near = other
)
SELECT symbol, min(other) AS group_symbol, count(*) AS group_size FROM reachable GROUP BY symbol
