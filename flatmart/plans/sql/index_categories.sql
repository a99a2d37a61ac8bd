WITH towns AS (
    SELECT town, row_number() OVER (ORDER BY count(*) DESC, town) - 1 AS number
    FROM model_train WHERE town IS NOT NULL GROUP BY town
), flat_types AS (
    SELECT flat_type, row_number() OVER (ORDER BY count(*) DESC, flat_type) - 1 AS number
    FROM model_train WHERE flat_type IS NOT NULL GROUP BY flat_type
), flat_models AS (
    SELECT flat_model, row_number() OVER (ORDER BY count(*) DESC, flat_model) - 1 AS number
    FROM model_train WHERE flat_model IS NOT NULL GROUP BY flat_model
)
SELECT row_id, town, flat_type, flat_model,
       coalesce(towns.number, (SELECT count(*) FROM towns))::INTEGER AS town_idx,
       coalesce(flat_types.number, (SELECT count(*) FROM flat_types))::INTEGER AS flat_type_idx,
       coalesce(flat_models.number, (SELECT count(*) FROM flat_models))::INTEGER AS flat_model_idx
FROM model_test
LEFT JOIN towns USING (town)
LEFT JOIN flat_types USING (flat_type)
LEFT JOIN flat_models USING (flat_model)
