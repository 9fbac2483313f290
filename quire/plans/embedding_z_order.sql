-- Embeddings with a key in Z-order, positions from 1.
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
)
SELECT row_number() OVER (ORDER BY z, vec_id) AS position, vec_id, z FROM keys WHERE z IS NOT NULL
