-- The current version of every article: latest time, then greatest content (null lowest).
SELECT articleid, appid, content, updated_at FROM (
  SELECT *, row_number() OVER (
    PARTITION BY articleid ORDER BY updated_at DESC, content IS NOT NULL DESC, content DESC, appid DESC) AS rn
  FROM articles) WHERE rn = 1
