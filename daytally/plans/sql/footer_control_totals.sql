WITH footers AS (
    SELECT folder, file_name, order_id, read_amount(amount) AS footer_amount
    FROM pos_tickets WHERE row_id NOT IN (SELECT row_id FROM tickets)
)
SELECT
    folder, file_name, count(t.row_id) AS n_tickets,
    coalesce(sum(t.amount), 0)::DECIMAL(28, 4) AS ticket_total, footer_amount,
    (footer_amount - ticket_total)::DECIMAL(28, 4) AS gap,
    CASE
        WHEN f.order_id IS NOT NULL THEN 'last_row_is_sale'
        WHEN footer_amount IS NULL THEN 'no_total'
        WHEN gap = 0 THEN 'agrees'
        ELSE 'differs'
    END AS status
FROM footers f LEFT JOIN tickets t USING (folder, file_name)
GROUP BY folder, file_name, f.order_id, footer_amount
