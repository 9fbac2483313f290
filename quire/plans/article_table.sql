-- Every row of the article table.
SELECT articleid, appid, content, updated_at FROM articles
