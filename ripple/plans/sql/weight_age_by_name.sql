WITH s AS (SELECT name, weight, NULL::INTEGER AS age FROM name_weights UNION ALL SELECT name, NULL, age FROM name_ages)
SELECT name, min(weight) AS min_weight, max(weight) AS max_weight, min(age) AS min_age, max(age) AS max_age FROM s GROUP BY name
