-- One synchronous PageRank update of the saved ranks.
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
), s1 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM valid)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM valid WHERE len(links) = 0) / (SELECT count(*) FROM valid)) AS rank
  FROM valid p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM valid WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
)
SELECT page, rank FROM s1
