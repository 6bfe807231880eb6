-- One row per bike system with feed URLs, load counts, time range and station counts.
WITH s AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, min(feed_url) AS status_url, count(*) AS n,
                  min(loaded_at) AS f, max(loaded_at) AS l FROM station_status_raw GROUP BY 1),
i AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, min(feed_url) AS information_url, count(*) AS n,
             min(loaded_at) AS f, max(loaded_at) AS l FROM station_information_raw GROUP BY 1),
listed AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, count(*) AS n_listed
           FROM @stg_station_information@ WHERE station_id IS NOT NULL GROUP BY 1),
rep AS (SELECT regexp_replace(feed_url, '/[^/]*$', '') AS system_url, count(DISTINCT station_id) AS n_reporting
        FROM @stg_station_status@ WHERE station_id IS NOT NULL GROUP BY 1),
systems AS (SELECT system_url FROM s UNION SELECT system_url FROM i)
SELECT y.system_url, s.status_url, i.information_url, CAST(coalesce(s.n, 0) AS BIGINT) AS n_status_loads,
       CAST(coalesce(i.n, 0) AS BIGINT) AS n_information_loads,
       CASE WHEN s.f IS NULL THEN i.f WHEN i.f IS NULL THEN s.f ELSE least(s.f, i.f) END AS first_loaded_at,
       CASE WHEN s.l IS NULL THEN i.l WHEN i.l IS NULL THEN s.l ELSE greatest(s.l, i.l) END AS last_loaded_at,
       CAST(coalesce(listed.n_listed, 0) AS BIGINT) AS n_listed, CAST(coalesce(rep.n_reporting, 0) AS BIGINT) AS n_reporting
FROM systems y LEFT JOIN s USING (system_url) LEFT JOIN i USING (system_url)
LEFT JOIN listed USING (system_url) LEFT JOIN rep USING (system_url)
