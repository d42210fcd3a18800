-- Every touch, once for each customer linked to its person.
SELECT DISTINCT
    i.customer_id, t.person_id, t.event_occurred_ts, t.event_occurred_date, t.attribution_source_sk,
    (s.attribution_source_sk <> 'Direct') IS TRUE AS is_marketing
FROM web_touches t
JOIN identity_map i USING (person_id)
LEFT JOIN attribution_sources s ON s.attribution_source_sk = t.attribution_source_sk
