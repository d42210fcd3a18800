SELECT
    month, mta_order_type,
    diff <> 0 AS is_flagged,
    if(bool_or(diff <> 0) OVER (), 'warning', 'ok') AS overall_status,
    concat_ws('  ', '',
        strftime(month, '%Y-%m'),
        format('{:<8}', mta_order_type),
        'markov: ' || format('{:>8}', format('{:,}', markov_conversions::BIGINT)),
        'raw: ' || format('{:>8}', format('{:,}', raw_orders)),
        'diff: ' || format('{:+}', diff::BIGINT) || if(diff <> 0, ' :warning:', '')
    ) AS report_line
FROM ($reconcile_attribution)
