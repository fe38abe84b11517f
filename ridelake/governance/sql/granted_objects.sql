-- Every grant of a privilege with each catalog object that it covers.
SELECT grantee, privilege_name, object.*
FROM access_grants JOIN catalog_objects object USING (object_id)
WHERE grant_scope = 'OBJECT' AND privilege_name IS NOT NULL
UNION ALL
SELECT grantee, privilege_name, object.*
FROM access_grants JOIN catalog_objects object USING (object_schema, object_kind)
WHERE grant_scope = if(created_at <= granted_at, 'ALL', 'FUTURE') AND privilege_name IS NOT NULL
