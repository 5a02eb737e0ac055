-- Importances summed per source column.
SELECT *, importance_rank <= 6 AS is_top
FROM (
    SELECT
        bundle_id, source_column, count(*) AS n_inputs, sum(e.importance) AS importance,
        row_number() OVER (
            PARTITION BY bundle_id ORDER BY round(sum(e.importance), 9) DESC, min(place)
        )::INT AS importance_rank
    FROM (
        SELECT *, if(feature ^@ 'num__', feature[6:], (
            SELECT arg_max(name, length(name)) FROM unnest(categorical_names) names(name)
            WHERE feature = 'cat__' || name OR feature ^@ ('cat__' || name || '_')
        )) AS source_column
        FROM importance_entries
    ) e
    WHERE source_column IS NOT NULL
    GROUP BY 1, 2
)
