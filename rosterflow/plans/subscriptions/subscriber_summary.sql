-- uses: summary_versions
SELECT date, email, name, status, payment_plan, cancel_count FROM summary_versions WHERE version = 'fresh'
