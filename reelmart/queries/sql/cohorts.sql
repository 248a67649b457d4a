SELECT * RENAME (release_year AS start_year), $decade(release_year) AS decade FROM list_clean
