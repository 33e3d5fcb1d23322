WITH ${parsed_lines}
SELECT * FROM parsed
