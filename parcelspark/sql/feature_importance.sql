-- Features of every registered model ranked by importance.
WITH e AS (SELECT model_id, name, segment, unnest(map_keys(feature_importance)) AS feature,
                  unnest(map_values(feature_importance)) AS importance FROM model_registry)
SELECT model_id, name, segment, feature, importance,
       CAST(row_number() OVER (PARTITION BY model_id ORDER BY importance DESC, feature) AS INTEGER) AS rank
FROM e
