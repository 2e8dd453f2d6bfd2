WITH visits AS (
    SELECT *, count(*) OVER (PARTITION BY merchant) AS customers
    FROM (SELECT DISTINCT merchant, customer_id FROM clean_rows WHERE customer_id IS NOT NULL)
)
SELECT a.merchant AS merchant_a, b.merchant AS merchant_b, count(*) AS shared_customers,
       count(*) / (a.customers + b.customers - count(*)) AS jaccard
FROM visits a JOIN visits b ON a.customer_id = b.customer_id AND a.merchant < b.merchant
GROUP BY a.merchant, b.merchant, a.customers, b.customers
HAVING count(*) >= 5
