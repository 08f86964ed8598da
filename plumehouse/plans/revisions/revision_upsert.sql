-- uses: ranked_versions
SELECT * EXCLUDE (wins, wins_in_feeds, is_revised) FROM ranked_versions WHERE wins
