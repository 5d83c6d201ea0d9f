-- Saved adjacency lines that a ranking must not use, with the first reason that applies.
WITH distinct_values AS (
  SELECT value, min(line_id) AS first_id FROM graph_snapshot WHERE value <> '' GROUP BY value
), entries AS (
  SELECT value, string_split(value, '~~')[1] AS page FROM distinct_values
), per_page AS (
  SELECT page, count(*) AS n FROM entries WHERE page <> '' GROUP BY page
)
SELECT line_id, shard, reason FROM (
  SELECT g.line_id, g.shard,
         CASE WHEN g.value = '' THEN 'empty'
              WHEN g.line_id <> d.first_id THEN 'repeat'
              WHEN e.page = '' THEN 'empty_page'
              WHEN p.n > 1 THEN 'conflict' END AS reason
  FROM graph_snapshot g
  LEFT JOIN distinct_values d ON d.value = g.value
  LEFT JOIN entries e ON e.value = g.value
  LEFT JOIN per_page p ON p.page = e.page
) WHERE reason IS NOT NULL
