SELECT grantee AS user_name, held AS exempt_role, min(path.depth) + 1 AS depth,
       first(granted_role ORDER BY path.depth, granted_role) AS first_role, count(DISTINCT granted_role) AS entry_roles
FROM access_grants JOIN ${role_paths} path ON holder = granted_role
WHERE grant_scope = 'ROLE' AND held IN ('MASKING_ADMIN', 'ACCOUNTADMIN')
  AND grantee IN (SELECT grantee FROM access_grants WHERE grantee_kind = 'USER')
GROUP BY ALL
