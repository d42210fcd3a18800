-- Rows, nulls and empty texts per column of the relation checked.
SELECT column_name, counts.*
FROM (
    UNPIVOT (
        SELECT {
            'row_count': count(*),
            'null_count': count(*) - count(COLUMNS(*)),
            'empty_count': count(if(COLUMNS(*)::VARCHAR = '', 1, NULL))
        }
        FROM checked
    ) ON COLUMNS(*) INTO NAME column_name VALUE counts
)
