-- Every prepared record walked down every tree, and weighed by the linear model.
WITH RECURSIVE walk AS (
    SELECT source, id, unnest(ARRAY(SELECT DISTINCT tree_id FROM champion_trees)) AS tree_id, 0::BIGINT AS node_no
    FROM ${prepared_records}
    UNION ALL
    SELECT source, id, tree_id, if(coalesce(value < split_at, missing_left), left_node, right_node)
    FROM walk JOIN champion_trees USING (tree_id, node_no) LEFT JOIN ${record_slots} USING (source, id, slot)
    WHERE NOT is_leaf
), champion AS (
    SELECT source, id, 1 / (1 + exp(-sum(leaf_value))) AS subscription_probability
    FROM walk JOIN champion_trees USING (tree_id, node_no)
    WHERE is_leaf
    GROUP BY ALL
), challenger AS (
    SELECT source, id,
           if(count(value) = count(*), 1 / (1 + exp(-sum(weight * (value - center) / spread))), NULL)
               AS challenger_probability
    FROM ${record_slots} JOIN challenger_weights USING (slot)
    GROUP BY ALL
)
SELECT * FROM ${prepared_records} JOIN champion USING (source, id) JOIN challenger USING (source, id)
