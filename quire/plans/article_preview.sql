-- The first ten articles with content by id, time and content.
SELECT (row_number() OVER (ORDER BY articleid, updated_at, content))::INTEGER AS rank, articleid, content FROM (
  SELECT * FROM articles WHERE content IS NOT NULL ORDER BY articleid, updated_at, content LIMIT 10)
