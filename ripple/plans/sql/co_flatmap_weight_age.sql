SELECT 'weight' AS side, coalesce(name, 'null') || '的体重是' || coalesce(CAST(weight AS VARCHAR), 'null') || '斤' AS text FROM name_weights, range(2) g(k)
UNION ALL SELECT 'age', coalesce(name, 'null') || '的年龄是' || coalesce(CAST(age AS VARCHAR), 'null') || '岁' FROM name_ages
