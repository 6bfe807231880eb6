-- Top-level payload keys per feed with the span of loads that carried them.
SELECT feed, k AS field_name, count(*) AS n_rows, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM (SELECT feed, loaded_at, unnest(list_distinct(json_keys(raw_json))) AS k FROM @_landing@
      WHERE raw_json IS NOT NULL AND json_type(raw_json) = 'OBJECT')
GROUP BY 1, 2
