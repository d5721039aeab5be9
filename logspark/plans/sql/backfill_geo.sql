SELECT l.id, g.country_code AS gip_country, g.city AS gip_city
FROM (SELECT id, CASE WHEN regexp_full_match(ipnr, '[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+')
       AND try_cast(split_part(ipnr, '.', 1) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 2) AS BIGINT) <= 255
       AND try_cast(split_part(ipnr, '.', 3) AS BIGINT) <= 255 AND try_cast(split_part(ipnr, '.', 4) AS BIGINT) <= 255
     THEN try_cast(split_part(ipnr, '.', 1) AS BIGINT) * 16777216 + try_cast(split_part(ipnr, '.', 2) AS BIGINT) * 65536
        + try_cast(split_part(ipnr, '.', 3) AS BIGINT) * 256 + try_cast(split_part(ipnr, '.', 4) AS BIGINT) END AS n FROM request_log) l
LEFT JOIN geo_ranges g ON l.n BETWEEN g.ip_lo AND g.ip_hi
