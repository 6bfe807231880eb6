-- Stations appearing in or disappearing from consecutive information loads.
WITH l AS (SELECT system_url, seq, loaded_at FROM @_ordered_loads@),
s AS (SELECT DISTINCT system_url, seq, station_id FROM @_first_elements@)
SELECT l.system_url, l.loaded_at, c.station_id, 'added' AS change
FROM l JOIN s c ON c.system_url = l.system_url AND c.seq = l.seq
WHERE l.seq > 1 AND NOT EXISTS (SELECT 1 FROM s p WHERE p.system_url = l.system_url AND p.seq = l.seq - 1 AND p.station_id = c.station_id)
UNION ALL
SELECT l.system_url, l.loaded_at, p.station_id, 'removed'
FROM l JOIN s p ON p.system_url = l.system_url AND p.seq = l.seq - 1
WHERE NOT EXISTS (SELECT 1 FROM s c WHERE c.system_url = l.system_url AND c.seq = l.seq AND c.station_id = p.station_id)
