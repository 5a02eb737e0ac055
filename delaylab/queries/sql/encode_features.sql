-- Every processed flight as scaled numbers and one-hot positions.
WITH slots AS (
    SELECT feature, slot, (SELECT count(*) FROM fit_numeric_scaling)
        + row_number() OVER (ORDER BY "position", slot) - 1 AS input_no
    FROM (
        SELECT DISTINCT feature, "position", slot
        FROM category_vocabulary JOIN feature_availability USING (feature)
    )
),
numbers AS (
    SELECT row_id, list((coalesce(x, fill_value) - center) / spread ORDER BY "position") AS numeric_values
    FROM numeric_feature_values JOIN fit_numeric_scaling USING (feature) GROUP BY 1
),
hot AS (
    SELECT row_id, list(input_no::INT ORDER BY input_no) AS inputs
    FROM categorical_feature_values
    JOIN category_vocabulary USING (feature, category)
    JOIN slots USING (feature, slot)
    GROUP BY 1
)
SELECT
    row_id, split, is_delayed, numeric_values,
    coalesce(inputs, []) AS hot_positions,
    (SELECT max(input_no) + 1 FROM slots)::INT AS n_inputs
FROM stratified_split JOIN numbers USING (row_id) LEFT JOIN hot USING (row_id)
