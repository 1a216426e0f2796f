-- uses: excluded_modules
SELECT id AS module_id FROM point_rules
WHERE trigger_slug = 'wlm_add_to_membership' AND trigger_points IS NOT NULL AND id NOT IN (FROM excluded_modules)
