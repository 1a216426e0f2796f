-- uses: post_attributes
WITH RECURSIVE subscriptions AS (SELECT id FROM posts WHERE post_type = 'shop_subscription'),
links AS (
    SELECT post_id AS id, named_id AS parent FROM post_attributes
    WHERE shown AND meta_key = '_subscription_resubscribe'
      AND post_id IN (FROM subscriptions) AND named_id IN (FROM subscriptions)
), chains(id, root_id, depth) AS (
    SELECT id, id, 0 FROM subscriptions ANTI JOIN links USING (id)
    UNION ALL SELECT l.id, c.root_id, c.depth + 1 FROM chains c JOIN links l ON l.parent = c.id
)
SELECT id AS subscription_id, root_id, depth, nullif(count(root_id) OVER (PARTITION BY root_id), 0) AS chain_size
FROM subscriptions LEFT JOIN chains USING (id)
