-- Metrics whose name, description or a tag contains 'account', ignoring case.
SELECT metric_id, name FROM metric_catalog
WHERE contains(lower(name), 'account') OR contains(lower(description), 'account')
   OR len(list_filter(tags, lambda t: contains(lower(t), 'account'))) > 0
