-- Practical only for small chains: the closure takes one step per campaign.
WITH journeys AS MATERIALIZED (
    SELECT DISTINCT
        journey_id, struct_pack(order_date, region, mta_order_type) AS grp,
        if(campaign_touchpoints NOT IN ('', 'None'), campaign_touchpoints, 'MISSING') AS path,
        is_converted::INT AS converted, (NOT is_converted)::INT AS non_converted
    FROM campaign_paths
    WHERE order_date IS NOT NULL AND is_converted IS NOT NULL
        AND mta_order_type IN ('first_b', 'winback')
)
SELECT * RENAME (unified_attribution_key AS campaign_key) FROM ($group_credit)
