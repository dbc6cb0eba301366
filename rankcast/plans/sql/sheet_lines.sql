-- The non-empty lines of every result sheet, split into fields. Line 1 is the header.
WITH split AS (
    SELECT file_id, list_filter(regexp_split_to_array(csv_text, '\r?\n'), lambda l: l <> '') AS lines
    FROM result_files
), numbered AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM split
)
SELECT file_id, line_no,
       regexp_full_match(line, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
       list_transform(
           regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^",]*),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
       ) AS fields
FROM numbered
