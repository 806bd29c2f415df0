-- The latest registered model per name, model and segment.
SELECT name, model_name, segment, model_id, accuracy, ts, path FROM model_registry
QUALIFY row_number() OVER (PARTITION BY name, model_name, segment ORDER BY ts DESC, model_id DESC) = 1
