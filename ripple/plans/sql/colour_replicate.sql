SELECT seq, color FROM colors, range(2) g(k)
WHERE (color = 'white' AND k = 0) OR color = 'black'
