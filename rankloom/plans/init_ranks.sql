-- Valid pages of a saved adjacency file, each at the starting rank 1/N.
WITH distinct_values AS (
  SELECT value, min(line_id) AS first_id FROM graph_snapshot WHERE value <> '' GROUP BY value
), entries AS (
  SELECT f[1] AS page, list_filter(f[2:], lambda x: x <> '') AS links
  FROM (SELECT string_split(value, '~~') AS f FROM distinct_values)
), valid AS MATERIALIZED (
  SELECT page, links FROM entries
  WHERE page <> '' AND page IN (SELECT page FROM entries WHERE page <> '' GROUP BY page HAVING count(*) = 1)
)
SELECT page, links, CAST(1 AS DOUBLE) / (SELECT count(*) FROM valid) AS rank FROM valid
