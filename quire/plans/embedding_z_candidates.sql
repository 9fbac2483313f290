-- Z-order neighbourhood (len 5) of every embedding, by the definition over all pairs.
WITH ints AS (
  SELECT vec_id, list_transform(embedding, lambda x: trunc((x::DOUBLE + 1) * 100000)::BIGINT) AS v FROM embeddings
  WHERE embedding IS NOT NULL
), keys AS (
  SELECT vec_id,
    CASE WHEN len(list_filter(v, lambda x: x IS NULL OR x < 0 OR x > 262143)) = 0 THEN
      array_to_string(list_transform(range(17, -1, -1),
        lambda b: array_to_string(list_transform(v, lambda x: ((x >> b) & 1)::VARCHAR), '')), '')
    END AS z
  FROM ints
),
k AS (SELECT * FROM keys WHERE z IS NOT NULL),
above AS (
  SELECT q.vec_id AS query_id, p.vec_id AS candidate_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY p.z, p.vec_id) AS r,
    count(*) OVER (PARTITION BY q.vec_id) AS g
  FROM k q JOIN k p ON p.z >= q.z),
below AS (
  SELECT q.vec_id AS query_id, p.vec_id AS candidate_id,
    row_number() OVER (PARTITION BY q.vec_id ORDER BY p.z DESC, p.vec_id) AS r,
    count(*) OVER (PARTITION BY q.vec_id) AS l
  FROM k q JOIN k p ON p.z < q.z),
sizes AS (
  SELECT k.vec_id AS query_id,
    (SELECT count(*) FROM k p WHERE p.z >= k.z) AS g,
    (SELECT count(*) FROM k p WHERE p.z < k.z) AS l
  FROM k)
SELECT a.query_id, a.candidate_id, 'above' AS side FROM above a JOIN sizes s USING (query_id)
WHERE a.r <= least(s.g, greatest(5, 10 - s.l))
UNION ALL
SELECT b.query_id, b.candidate_id, 'below' AS side FROM below b JOIN sizes s USING (query_id)
WHERE b.r <= least(s.l, greatest(5, 10 - s.g))
