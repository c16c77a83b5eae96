SELECT * FROM correlations
QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY round(correlation, 9) DESC, peer) <= 5
