WITH ends AS (
  SELECT gender, bool_or(age IS NULL) AS unknown, min(age) AS lowest, max(age) AS highest
  FROM shop_users GROUP BY gender
), tagged AS (
  SELECT first_name, last_name, u.gender, age, unnest(['youngest', 'oldest']) AS tag,
         unnest([CASE WHEN unknown THEN age IS NULL ELSE age = lowest END, age IS NOT DISTINCT FROM highest]) AS holds
  FROM shop_users u JOIN ends e ON u.gender IS NOT DISTINCT FROM e.gender
), sizes AS (
  SELECT gender, tag, count(*) AS count FROM tagged WHERE holds GROUP BY gender, tag
)
SELECT first_name, last_name, t.gender, age, t.tag, count
FROM tagged t JOIN sizes s ON t.gender IS NOT DISTINCT FROM s.gender AND t.tag = s.tag
WHERE holds
