WITH ${data_lines}
SELECT path, line_no,
       row_number() OVER (PARTITION BY path ORDER BY line_no) - 1 AS file_position,
       row_number() OVER (ORDER BY path, line_no) - 1 AS position
FROM data_lines
