WITH RECURSIVE remaining(trims, merchant, amount) AS (
    SELECT 0, merchant, amount FROM clean_rows WHERE merchant IS NOT NULL
    UNION ALL
    SELECT trims + 1, merchant, amount
    FROM remaining
    WHERE trims < 10
    WINDOW own AS (PARTITION BY merchant)
    QUALIFY abs(amount - avg(amount) OVER own) <= 3 * stddev_pop(amount) OVER own + 0.000001
)
SELECT merchant, count(*) FILTER (trims = 0) AS txn_count, count(*) FILTER (trims = 10) AS remaining_count,
       avg(amount) FILTER (trims = 10) AS mean_amount,
       mean_amount + 3 * stddev_pop(amount) FILTER (trims = 10) AS upper_limit
FROM remaining
GROUP BY merchant
