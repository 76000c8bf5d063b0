WITH counted AS (
    SELECT *, count(*) OVER (PARTITION BY store) AS n_in_store FROM mapped_orders
)
SELECT
    store, cancel_owner, cancel_reason, count(*) AS n_orders,
    count(*) FILTER (status = 'Cancelled') AS n_cancelled,
    coalesce(sum(amount) FILTER (status = 'Cancelled'), 0)::DECIMAL(28, 4) AS lost_amount,
    (coalesce(sum(amount), 0) - lost_amount)::DECIMAL(28, 4) AS disputed_amount,
    count(*) / n_in_store AS share_of_orders
FROM counted
WHERE cancel_reason IS NOT NULL OR status = 'Cancelled'
GROUP BY store, cancel_owner, cancel_reason, n_in_store
