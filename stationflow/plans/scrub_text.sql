-- Landed lines without quotes, stripped of white space.
SELECT DISTINCT landing_file, line_no, regexp_replace(replace(line, '"', ''), '^\s+|\s+$', '', 'g') AS line FROM landed_lines
