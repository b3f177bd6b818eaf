SELECT r.rule_id, r.column_name, r.rule_order, arg_min(e.rule_id, e.rule_order) AS shadowed_by
FROM code_rules r JOIN code_rules e
  ON e.column_name = r.column_name AND e.rule_order < r.rule_order
 AND ((e.match_kind = 'prefix' AND starts_with(r.pattern, e.pattern))
   OR (e.match_kind = 'exact' AND r.match_kind = 'exact' AND e.pattern = r.pattern))
GROUP BY r.rule_id, r.column_name, r.rule_order
