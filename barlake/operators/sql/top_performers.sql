SELECT * EXCLUDE (place) FROM ranked WHERE place <= 3
