-- Ten PageRank steps over a saved adjacency file, lists ranked as written.
WITH distinct_values AS (
  SELECT value, min(line_id) AS first_id FROM graph_snapshot WHERE value <> '' GROUP BY value
), entries AS (
  SELECT f[1] AS page, list_filter(f[2:], lambda x: x <> '') AS links
  FROM (SELECT string_split(value, '~~') AS f FROM distinct_values)
), valid AS MATERIALIZED (
  SELECT page, links FROM entries
  WHERE page <> '' AND page IN (SELECT page FROM entries WHERE page <> '' GROUP BY page HAVING count(*) = 1)
), s0 AS MATERIALIZED (
  SELECT page, links, CAST(1 AS DOUBLE) / (SELECT count(*) FROM valid) AS rank FROM valid
), s1 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s0)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s0 WHERE len(links) = 0) / (SELECT count(*) FROM s0)) AS rank
  FROM s0 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s0 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s2 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s1)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s1 WHERE len(links) = 0) / (SELECT count(*) FROM s1)) AS rank
  FROM s1 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s1 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s3 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s2)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s2 WHERE len(links) = 0) / (SELECT count(*) FROM s2)) AS rank
  FROM s2 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s2 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s4 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s3)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s3 WHERE len(links) = 0) / (SELECT count(*) FROM s3)) AS rank
  FROM s3 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s3 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s5 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s4)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s4 WHERE len(links) = 0) / (SELECT count(*) FROM s4)) AS rank
  FROM s4 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s4 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s6 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s5)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s5 WHERE len(links) = 0) / (SELECT count(*) FROM s5)) AS rank
  FROM s5 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s5 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s7 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s6)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s6 WHERE len(links) = 0) / (SELECT count(*) FROM s6)) AS rank
  FROM s6 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s6 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s8 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s7)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s7 WHERE len(links) = 0) / (SELECT count(*) FROM s7)) AS rank
  FROM s7 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s7 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s9 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s8)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s8 WHERE len(links) = 0) / (SELECT count(*) FROM s8)) AS rank
  FROM s8 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s8 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
), s10 AS MATERIALIZED (
  SELECT p.page, p.links,
         CAST(0.15 AS DOUBLE) / (SELECT count(*) FROM s9)
         + CAST(0.85 AS DOUBLE) * (coalesce(i.in_sum, 0.0)
             + (SELECT coalesce(sum(rank), 0.0) FROM s9 WHERE len(links) = 0) / (SELECT count(*) FROM s9)) AS rank
  FROM s9 p LEFT JOIN (
    SELECT dst AS page, sum(share) AS in_sum
    FROM (SELECT unnest(links) AS dst, rank / len(links) AS share FROM s9 WHERE len(links) > 0)
    GROUP BY dst
  ) i USING (page)
)
SELECT page, rank FROM s10
