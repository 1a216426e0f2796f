-- uses: campaign_windows, campaign_recipients, member_logins
WITH accounts AS (
    SELECT DISTINCT campaign_id, id AS user_id FROM campaign_recipients JOIN users ON lower(user_email) = email
), activity AS (
    SELECT campaign_id, user_id, bool_or(login_time < anchor) AS was_active, bool_or(login_time >= anchor) AS is_active
    FROM campaign_windows JOIN member_logins
      ON login_time >= anchor - INTERVAL 72 HOUR AND login_time < anchor + INTERVAL 72 HOUR
    GROUP BY ALL
)
SELECT campaign_id, count(user_id) AS accounts, count(*) FILTER (was_active) AS active_before,
       count(*) FILTER (is_active) AS active_after, count(*) FILTER (is_active AND NOT was_active) AS activated
FROM campaign_windows LEFT JOIN accounts USING (campaign_id) LEFT JOIN activity USING (campaign_id, user_id)
GROUP BY campaign_id
