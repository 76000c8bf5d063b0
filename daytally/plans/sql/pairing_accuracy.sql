SELECT
    store, strategy, count(*) AS n_rows,
    count(*) FILTER (pos_seq = platform_seq) AS n_two_sided,
    count(comment_ref) FILTER (pos_seq = platform_seq) AS n_checkable,
    count(*) FILTER (ref_matches) AS n_confirmed,
    n_confirmed / nullif(n_checkable, 0) AS accuracy,
    sum(abs(difference))::DECIMAL(28, 4) AS absolute_difference
FROM dual_pairing
WHERE seq IS NOT NULL
GROUP BY store, strategy
