SELECT path, count(*) AS cnt FROM (
  SELECT regexp_extract(value, 'GET (\S+)', 1) AS path FROM archive_lines)
WHERE path <> '' AND path <> '/' AND NOT regexp_matches(path, '^/favicon.ico|^/apple-touch|^/rss.xml|^/robots.txt')
GROUP BY path
