-- Rows whose file path matches bid_data/bid2026-11-0[1-3]/*/part-*.
SELECT source_path, line_no, value FROM bid_log
WHERE regexp_full_match(source_path, 'bid_data/bid2026-11-0[1-3]/[^/]*/part-[^/]*')
