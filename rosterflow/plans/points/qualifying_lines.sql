-- uses: live_lines
SELECT post_id, user_id, order_item_id, product_id FROM live_lines
WHERE product_id IN ('170209', '170210', '170219', '170220', '170221', '170223', '170226', '170230', '729842')
