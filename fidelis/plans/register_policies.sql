SELECT name AS policy_name, description, rules, coalesce(enforcement_level, 'warning') AS enforcement_level, created_at
FROM policies
QUALIFY row_number() OVER (PARTITION BY name ORDER BY created_at DESC, policy_id DESC) = 1
