-- Checks of the publisher rule table.
WITH p AS (
  SELECT *, list_contains(value_rules, 'middle_band') OR list_contains(value_rules, 'right_band') AS needs_crop FROM publishers
)
SELECT source_id, source_ord, CAST(len(value_rules) AS INTEGER) AS n_rules, needs_crop, link_rule IS NOT NULL AS needs_link,
  len(list_filter(value_rules, lambda r: NOT list_contains(['card_value', 'table_cell_value', 'middle_band', 'right_band', 'labelled_value', 'page_fallback_value', 'multiline_value', 'line_scan_value', 'index_value', 'section_value'], r))) = 0
  AND (NOT needs_crop OR band_height IS NOT NULL)
  AND (NOT (list_contains(value_rules, 'labelled_value') OR list_contains(value_rules, 'page_fallback_value')) OR gate_pattern IS NOT NULL)
  AND (availability_rule <> 'visible_marker' OR marker_template IS NOT NULL) AS complete
FROM p
