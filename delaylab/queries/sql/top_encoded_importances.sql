-- The 25 largest importances of each bundle.
SELECT
    bundle_id,
    row_number() OVER (PARTITION BY bundle_id ORDER BY importance DESC, place)::INT AS importance_rank,
    feature, importance
FROM importance_entries
QUALIFY importance_rank <= 25
