WITH batch AS ($attribution_csv_export)
SELECT * FROM ($upserted_credit)
