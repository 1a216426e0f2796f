-- uses: unlock_counts, required_modules
SELECT * FROM unlock_counts WHERE unlocked = (SELECT count(*) FROM required_modules)
