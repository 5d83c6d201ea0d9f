-- Saved rank lines that a restart must not use, with the first reason that applies.
WITH distinct_values AS (
  SELECT value, min(line_id) AS first_id FROM rank_snapshot WHERE value <> '' GROUP BY value
), fields AS (
  SELECT value, first_id, string_split(value, '~~') AS f FROM distinct_values
), entries AS (
  SELECT value, first_id, f[1] AS page, len(f) AS n_fields,
         list_filter(f[2:len(f) - 1], lambda x: x <> '') AS links,
         CASE WHEN regexp_full_match(f[len(f)], '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?')
              THEN TRY_CAST(f[len(f)] AS DOUBLE) END AS rank
  FROM fields
), checked AS (
  SELECT *, CASE WHEN n_fields < 2 THEN 'too_few_fields'
                 WHEN page = '' THEN 'empty_page'
                 WHEN rank IS NULL OR isinf(rank) THEN 'bad_rank' END AS problem
  FROM entries
), valid AS MATERIALIZED (
  SELECT page, links, rank FROM checked
  WHERE problem IS NULL
    AND page IN (SELECT page FROM checked WHERE problem IS NULL GROUP BY page HAVING count(*) = 1)
)
SELECT line_id, shard, reason FROM (
  SELECT r.line_id, r.shard,
         CASE WHEN r.value = '' THEN 'empty'
              WHEN r.line_id <> c.first_id THEN 'repeat'
              WHEN c.problem IS NOT NULL THEN c.problem
              WHEN p.n > 1 THEN 'conflict' END AS reason
  FROM rank_snapshot r
  LEFT JOIN checked c ON c.value = r.value
  LEFT JOIN (SELECT page, count(*) AS n FROM checked WHERE problem IS NULL GROUP BY page) p
         ON p.page = c.page AND c.problem IS NULL
) WHERE reason IS NOT NULL
