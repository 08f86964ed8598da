-- uses: loaded_facts
SELECT * EXCLUDE (load_year) FROM loaded_facts WHERE load_year = 2020
