-- One row per column of the enclosing statement's table "profiled".
UNPIVOT (
    SELECT {
        'row_count': count(*),
        'null_count': count(*) - count(COLUMNS(*)),
        'distinct_count': count(DISTINCT COLUMNS(*)),
        'blank_count': count(nullif(trim(COLUMNS(*)::VARCHAR, ' ') = '', false)),
        'max_length': max(if(typeof(COLUMNS(*)) = 'VARCHAR', length(COLUMNS(*)::VARCHAR), NULL))::INT
    }
    FROM profiled
) ON COLUMNS(*) INTO NAME column_name VALUE figure
