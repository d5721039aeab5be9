SELECT CASE WHEN t IS NULL THEN 'null' WHEN regexp_full_match(t, '-?[0-9]+') THEN 'integer' ELSE 'text' END AS kind,
       count(*) AS cnt FROM legacy_log GROUP BY 1
