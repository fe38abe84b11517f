SELECT grantee, privilege_name, object_id, count(*) AS grants, max(granted_at) AS last_granted_at,
       if(created_at IS NULL, 'OBJECT_DROPPED', 'COVERED_BY_SCHEMA') AS reason
FROM access_grants single LEFT JOIN catalog_objects object USING (object_id)
WHERE grant_scope = 'OBJECT' AND privilege_name IS NOT NULL AND object_id IS NOT NULL
  AND (created_at IS NULL OR EXISTS (
      FROM access_grants wide
      WHERE wide.grantee = single.grantee AND wide.privilege_name = single.privilege_name
        AND wide.object_schema = object.object_schema AND wide.object_kind = object.object_kind
        AND wide.grant_scope = if(created_at <= wide.granted_at, 'ALL', 'FUTURE')))
GROUP BY ALL
