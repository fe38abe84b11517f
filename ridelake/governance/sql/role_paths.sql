-- Every name with itself at depth 0, and with each role it holds at the least depth.
WITH RECURSIVE paths(holder, held, depth) USING KEY (holder, held) AS (
    SELECT DISTINCT name, name, 0
    FROM (SELECT unnest([grantee, granted_role]) AS name FROM access_grants)
    WHERE name IS NOT NULL
    UNION ALL
    SELECT DISTINCT holder, granted_role, depth + 1
    FROM paths JOIN access_grants ON grantee = held
    WHERE grant_scope = 'ROLE' AND granted_role IS NOT NULL
      AND NOT EXISTS (FROM recurring.paths known WHERE known.holder = paths.holder AND known.held = granted_role)
)
SELECT * FROM paths
