SELECT table_name, year, month, count(*) AS row_count, count(DISTINCT id) AS distinct_ids
FROM ($stored_ids)
GROUP BY ALL
