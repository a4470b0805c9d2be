-- For the caller's `nodes` (node) and `edges` (a, b): each node with the lowest one it can reach.
WITH RECURSIVE reach (node, other) AS (
    SELECT node, node FROM nodes
    UNION
    SELECT node, b FROM reach JOIN (FROM edges UNION SELECT b, a FROM edges) ON a = other
)
SELECT node, min(other) AS lowest, count(*) AS size FROM reach GROUP BY node
