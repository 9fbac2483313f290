-- Exact five nearest embeddings of every embedding by quantised squared distance, ties by id.
WITH ok AS (
  SELECT vec_id, embedding FROM embeddings
  WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: x IS NULL)) = 0
), common AS (
  SELECT len(embedding) AS n FROM ok GROUP BY 1 ORDER BY count(*) DESC, n LIMIT 1
), pts AS (
  SELECT vec_id, list_transform(embedding, lambda x: trunc(x::DOUBLE * 100000)::BIGINT) AS q
  FROM ok WHERE len(embedding) = (SELECT n FROM common)
), pairs AS (
  SELECT a.vec_id AS query_id, b.vec_id,
    list_reduce(list_transform(range(len(a.q)), lambda i: (a.q[i + 1] - b.q[i + 1]) * (a.q[i + 1] - b.q[i + 1])), lambda x, y: x + y) AS d2
  FROM pts a JOIN pts b ON true
)
SELECT query_id, rank, vec_id, sqrt(d2::DOUBLE) / 100000.0 AS distance FROM (
  SELECT *, (row_number() OVER (PARTITION BY query_id ORDER BY d2, vec_id))::INTEGER AS rank FROM pairs
) WHERE rank <= 5
