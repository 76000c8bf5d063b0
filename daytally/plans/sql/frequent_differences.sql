WITH counted AS (
    SELECT (amount - platform_amount)::DECIMAL(18, 4) AS difference, count(*) AS n_sales
    FROM sales_with_cited_order WHERE amount <> platform_amount GROUP BY ALL
)
SELECT *, (sum(n_sales) OVER ())::BIGINT AS n_differing
FROM counted
QUALIFY n_sales * 50 >= n_differing
