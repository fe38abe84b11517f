SELECT holder AS role_name, held AS via_role, privilege_name, object_schema, count(DISTINCT object_id) AS objects
FROM ${role_paths} JOIN ${granted_objects} ON grantee = held
WHERE ends_with(holder, '_RO') AND privilege_name NOT IN ('SELECT', 'USAGE', 'MONITOR')
GROUP BY ALL
