-- Per landed file: rows, distinct and missing line numbers, and malformed rows.
WITH lines AS (
    SELECT source_path, line_no,
           len(string_split(regexp_replace(value, '[\x02]+$', ''), chr(2))) < 19 AS bad
    FROM (SELECT source_path, line_no, value FROM bid_log
          UNION ALL SELECT source_path, line_no, value FROM bid_log_incoming)
)
SELECT source_path, count(*) AS rows, count(DISTINCT line_no) AS lines,
       count(*) - count(DISTINCT line_no) AS repeated,
       max(line_no) + 1 - count(DISTINCT line_no) AS missing,
       count(*) FILTER (bad) AS malformed, min(line_no) FILTER (bad) AS first_malformed,
       count(*) FILTER (bad) = 0 AS accepted
FROM lines
GROUP BY source_path
