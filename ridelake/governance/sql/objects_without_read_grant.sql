SELECT object.*, count(DISTINCT grantee) AS other_readers
FROM catalog_objects object
LEFT JOIN ${granted_objects} given ON given.object_id = object.object_id AND privilege_name IN ('SELECT', 'ALL')
WHERE object.object_kind IN ('TABLE', 'DYNAMIC TABLE', 'VIEW')
GROUP BY ALL
HAVING count(*) FILTER (ends_with(grantee, '_RO')) = 0
