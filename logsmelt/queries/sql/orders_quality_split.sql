WITH tagged AS (
    SELECT o_orderkey, list_filter([
        CASE WHEN o_custkey IS NULL THEN 'customer_present' END,
        CASE WHEN coalesce(o_orderstatus, '') NOT IN ('F', 'O', 'P') THEN 'status_in_vocabulary' END,
        CASE WHEN o_totalprice IS NULL OR o_totalprice < 0 OR isnan(o_totalprice) THEN 'price_non_negative' END,
        CASE WHEN coalesce(o_orderpriority, '') NOT IN ('1-URGENT', '2-HIGH', '3-MEDIUM', '5-LOW') THEN 'priority_specified' END
    ], lambda rule: rule IS NOT NULL) AS dq_failed_rules
    FROM orders
),
checked AS (SELECT *, len(dq_failed_rules) = 0 AS is_valid FROM tagged)
SELECT o_orderkey, dq_failed_rules,
    CASE WHEN NOT is_valid THEN 'quarantine' WHEN ({{gate_passes}}) THEN 'clean' ELSE 'held' END AS destination
FROM checked
