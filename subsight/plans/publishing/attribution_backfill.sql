WITH batches AS (
    SELECT * FROM ($attribution_csv_export) WHERE order_date BETWEEN '2025-03-01' AND '2025-04-01'
)
SELECT * FROM ($published_slices)
