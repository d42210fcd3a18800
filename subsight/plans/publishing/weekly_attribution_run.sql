WITH batches AS (
    SELECT * FROM ($attribution_csv_export) WHERE order_date BETWEEN '2025-05-26' AND '2025-06-30'
)
SELECT * FROM ($published_slices)
