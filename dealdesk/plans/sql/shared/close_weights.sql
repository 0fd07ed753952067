-- One row whose map w holds the close model's weights.
SELECT coalesce(map(list(feature), list(weight)), map {'': 0e0}) AS w
FROM model_terms WHERE model_name = 'close' AND class_id = 1
