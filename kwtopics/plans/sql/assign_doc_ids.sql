-- Every row with its position by (source_path, line_no).
SELECT (row_number() OVER (ORDER BY source_path, line_no) - 1) AS doc_id, source_path, line_no, value FROM bid_log
