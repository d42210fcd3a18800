WITH mixes AS (
    SELECT order_id, coalesce(nullif(concat_ws('+',
        if(original_otp OR original_sub, 'original', NULL),
        if(flavor_otp OR flavor_sub, 'flavor', NULL),
        if(b_otp OR b_sub, 'b', NULL)
    ), ''), 'none') AS mix
    FROM ($order_baskets)
),
counts AS (
    SELECT
        date_trunc('month', s.order_created_ts)::DATE AS month,
        coalesce(p.mix, 'no_basket') AS prior_mix,
        coalesce(c.mix, 'no_basket') AS current_mix,
        count(*) AS order_count,
        count(DISTINCT customer_id) AS customer_count
    FROM ($order_sequence) s
    LEFT JOIN mixes c ON c.order_id = s.order_id
    LEFT JOIN mixes p ON p.order_id = s.prior_order_id
    WHERE s.order_rank > 1
    GROUP BY ALL
)
SELECT *, order_count / sum(order_count) OVER (PARTITION BY month, prior_mix) AS share FROM counts
