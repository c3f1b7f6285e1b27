WITH contents AS (
    SELECT file_id,
           count(*) FILTER (line_no <> 1) AS data_lines,
           max(raw_line) FILTER (line_no = 1) AS head,
           list(raw_line ORDER BY raw_line) FILTER (line_no <> 1) AS body
    FROM transfer_lines GROUP BY file_id
)
SELECT file_id, data_lines,
       min(file_id) OVER same AS original_file_id,
       file_id > min(file_id) OVER same AS is_resent
FROM contents WINDOW same AS (PARTITION BY head, body)
