-- The extract in the form that the model statements read: a group, a path and its two counts.
SELECT struct_pack(order_date, region, mta_order_type) AS grp, key_path AS path, converted, non_converted
FROM ($path_counts)
