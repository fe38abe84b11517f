WITH paths AS MATERIALIZED ${role_paths}
SELECT holder AS grantee, held AS held_role, depth,
       EXISTS (FROM paths back WHERE back.holder = forth.held AND back.held = forth.holder) AS is_mutual
FROM paths forth
WHERE depth > 0
