SELECT holder AS grantee, object_id, privilege_name, object_schema, object_kind, min(depth) AS depth
FROM ${role_paths} JOIN ${granted_objects} given ON given.grantee = held
GROUP BY ALL
