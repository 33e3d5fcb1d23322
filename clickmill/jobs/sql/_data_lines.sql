stripped AS (
    SELECT path, line_no, regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r$', '') AS text
    FROM log_lines
),
data_lines AS (
    SELECT *, first_value(text) OVER in_file AS header
    FROM stripped
    WHERE text <> ''
    WINDOW in_file AS (PARTITION BY path ORDER BY line_no)
    QUALIFY row_number() OVER in_file > 1
)
