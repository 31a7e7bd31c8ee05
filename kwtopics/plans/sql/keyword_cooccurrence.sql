-- Pairs of model keywords on at least 5 common valid training lines and with a lift above 1.
WITH fields AS (
  SELECT row_number() OVER () AS line,
         string_split(rtrim(value, chr(2)), chr(2)) AS f
  FROM bid_log
), trimmed AS (
  SELECT line, regexp_replace(regexp_replace(f[19], '^[\x00-\x20]+', ''), '[\x00-\x20]+$', '') AS field
  FROM fields WHERE len(f) >= 19
), tokens AS (
  SELECT line, unnest(CASE WHEN field = '' THEN [''] WHEN rtrim(field, ',') = '' THEN [] ELSE string_split(rtrim(field, ','), ',') END) AS keyword
  FROM trimmed
), held AS (
  SELECT DISTINCT line, keyword FROM tokens
), often AS (
  SELECT keyword, count(*) AS n FROM held GROUP BY keyword HAVING count(*) >= 5
), known AS (
  SELECT line, keyword, n FROM held JOIN often USING (keyword)
), pairs AS (
  SELECT a.keyword AS keyword_a, b.keyword AS keyword_b, count(*) AS lines, any_value(a.n) AS lines_a, any_value(b.n) AS lines_b
  FROM known a JOIN known b ON a.line = b.line AND a.keyword < b.keyword
  GROUP BY ALL HAVING count(*) >= 5
), total AS (
  SELECT count(*) AS n FROM trimmed
)
SELECT keyword_a, keyword_b, lines, lines_a, lines_b,
       lines * total.n::DOUBLE / (lines_a::DOUBLE * lines_b) AS lift
FROM pairs, total
WHERE lines::HUGEINT * total.n > lines_a::HUGEINT * lines_b
