SELECT color, sum(CASE color WHEN 'white' THEN 1 ELSE 2 END) AS copies
FROM colors WHERE color IN ('white', 'black') GROUP BY color
