SELECT e.id, e.export_date,
  coalesce((SELECT r.label FROM code_rules r
            WHERE r.column_name = 'city' AND r.match_kind = 'exact' AND r.pattern = upper(e.city)
            ORDER BY r.rule_order LIMIT 1), upper(e.city)) AS city
FROM incident_exports e
