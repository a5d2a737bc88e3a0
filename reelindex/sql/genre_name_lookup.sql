-- Genre documents named exactly 'Sci-Fi'.
SELECT id, name FROM genre WHERE modified IS NOT NULL AND name = 'Sci-Fi'
