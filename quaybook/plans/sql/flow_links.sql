-- uses: flow_traceability
WITH nodes AS (
    SELECT label, (row_number() OVER (ORDER BY label) - 1)::INTEGER AS node
    FROM (SELECT from_loc AS label FROM flow_traceability UNION SELECT to_loc FROM flow_traceability)
)
SELECT from_loc, to_loc, s.node AS source_node, t.node AS target_node, count(*) AS hops,
    sum(packages)::BIGINT AS packages
FROM flow_traceability JOIN nodes s ON s.label = from_loc JOIN nodes t ON t.label = to_loc
GROUP BY ALL
