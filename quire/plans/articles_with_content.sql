-- Id and HTML of every article row with content.
SELECT articleid, content FROM articles WHERE content IS NOT NULL
