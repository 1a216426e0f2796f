-- uses: labelled_attempts
SELECT date, email, logged_in FROM labelled_attempts
