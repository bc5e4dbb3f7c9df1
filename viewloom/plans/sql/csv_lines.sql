-- Each CSV line that is not skipped, split into fields; no fields if its quoting is broken.
SELECT file_name, ingestion_date,
    CASE WHEN regexp_full_match(',' || line_text, '(,("([^"]|"")*"|[^",][^,]*|))*') THEN [
        nullif(if(field[2] = '"', replace(field[3:-2], '""', '"'), field[2:]), '')
        FOR field IN regexp_extract_all(',' || line_text, ',("([^"]|"")*"|[^,]*)')
    ] END AS f
FROM feed_lines
WHERE file_name IN ('contents.csv', 'users.csv') AND line_no != 1 AND trim(line_text, ' ') != ''
