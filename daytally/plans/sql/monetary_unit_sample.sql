-- Whole numbers of ten-thousandths keep the divisions exact.
WITH lined_up AS (
    SELECT
        row_id, store, order_id, amount,
        (sum(amount) OVER (ORDER BY store, row_id))::DECIMAL(28, 4) AS running_total
    FROM channel_tickets WHERE amount > 0
)
SELECT *, (
    ((running_total + 250) * 10000)::HUGEINT // 5000000
    - ((running_total - amount + 250) * 10000)::HUGEINT // 5000000
)::BIGINT AS hits
FROM lined_up
WHERE hits > 0
