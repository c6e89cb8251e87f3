-- The records of every delivered file as lists of fields; the header is record 1.
WITH files AS (
    SELECT file_id,
        list_filter(regexp_split_to_array(regexp_replace(csv_text, '^\x{FEFF}', ''), '\r?\n'),
                    lambda line: line != '') AS lines
    FROM inbox_files
), records AS (
    SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS record_no FROM files
)
SELECT file_id, record_no,
    list_transform(regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1),
                   lambda field: if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field))
        AS fields
FROM records
