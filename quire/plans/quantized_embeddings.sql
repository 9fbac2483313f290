-- Embedding components times 100,000, truncated toward zero.
SELECT vec_id, list_transform(embedding, lambda x: trunc(x::DOUBLE * 100000)::BIGINT) AS q FROM embeddings
