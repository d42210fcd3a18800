-- credit_target after loading the relation batches: each slice holds the rows of its latest load.
SELECT * EXCLUDE loaded_on
FROM (
    SELECT *, '-infinity'::DATE AS loaded_on FROM credit_target
    UNION ALL BY NAME
    SELECT *, last_updated AS loaded_on FROM batches
)
QUALIFY loaded_on = max(loaded_on) OVER (PARTITION BY order_date, region)
