-- Line texts occurring in at least two rows.
SELECT value, count(*) AS n,
       count(DISTINCT (source_path, line_no)) AS n_positions,
       count(DISTINCT source_path) AS n_files
FROM bid_log GROUP BY value HAVING count(*) >= 2
