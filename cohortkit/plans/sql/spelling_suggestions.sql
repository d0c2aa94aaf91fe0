, vals AS (
  SELECT 'fam_hx' AS field, replace(replace(fam_hx, ' ', ''), '_', '') AS value FROM family
  UNION ALL SELECT 'trt_mod', trt_mod FROM treatments
), entries AS (
  SELECT 'fam_hx' AS field, relation AS entry FROM kin_degrees
  UNION ALL SELECT 'trt_mod', unnest(['lhrh', 'rt', 'rp'])
), counted AS (
  SELECT field, value, count(*) AS n_rows FROM vals
  WHERE value IS NOT NULL AND (field, value) NOT IN (SELECT (field, entry) FROM entries) GROUP BY ALL
), near AS (
  SELECT c.field, c.value, e.entry AS suggestion, CAST(levenshtein(c.value, e.entry) AS INTEGER) AS distance
  FROM counted c JOIN entries e ON e.field = c.field
  WHERE levenshtein(c.value, e.entry) <= 2 AND levenshtein(c.value, e.entry) < length(e.entry)
  QUALIFY distance = min(distance) OVER (PARTITION BY c.field, c.value)
)
SELECT c.field, c.value, n.suggestion, n.distance, c.n_rows
FROM counted c LEFT JOIN near n ON n.field = c.field AND n.value = c.value
