-- One row whose list holds a map of weights for each class of the status model.
SELECT list((SELECT coalesce(map(list(feature), list(weight)), map {'': 0e0})
             FROM model_terms WHERE model_name = 'status' AND class_id = k) ORDER BY k) AS class_weights
FROM range(3) classes(k)
