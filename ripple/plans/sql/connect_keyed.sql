SELECT name, 'weight' AS side, weight, CAST(NULL AS INTEGER) AS age FROM name_weights
UNION ALL SELECT name, 'age', CAST(NULL AS INTEGER), age FROM name_ages
