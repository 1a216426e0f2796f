-- uses: opens_and_clicks
SELECT c.event_id, c.profile_id, c.message_id, o.ts AS opened_at,
       (epoch_us(c.ts) - epoch_us(o.ts)) // 1000000 AS lag_seconds
FROM (FROM opens_and_clicks WHERE kind = 'clicked' AND profile_id IS NOT NULL AND message_id IS NOT NULL) c
ASOF LEFT JOIN (FROM opens_and_clicks WHERE kind = 'opened') o
  ON o.profile_id = c.profile_id AND o.message_id = c.message_id AND c.ts >= o.ts
