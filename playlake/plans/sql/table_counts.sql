SELECT name AS table_name, count(s.table_name) AS row_count, count(DISTINCT id) AS distinct_ids
FROM (VALUES ('songs'), ('artists'), ('users'), ('songplays'), ('time')) t(name)
LEFT JOIN ($stored_ids) s ON s.table_name = t.name
GROUP BY name
