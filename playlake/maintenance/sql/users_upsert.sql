WITH all_events AS (SELECT * FROM activity_log UNION ALL SELECT * FROM activity_delta),
old_users AS (SELECT *, true AS existed FROM ($current_users)),
new_users AS (WITH activity_log AS (SELECT * FROM all_events) SELECT * FROM ($current_users))
SELECT n.*,
       CASE WHEN existed IS NULL THEN 'inserted'
            WHEN n.level IS DISTINCT FROM o.level OR n.last_ts IS DISTINCT FROM o.last_ts THEN 'updated'
            ELSE 'unchanged' END AS outcome
FROM new_users n
LEFT JOIN old_users o
  ON n.userId IS NOT DISTINCT FROM o.userId AND n.firstName IS NOT DISTINCT FROM o.firstName
 AND n.lastName IS NOT DISTINCT FROM o.lastName AND n.gender IS NOT DISTINCT FROM o.gender
