SELECT *, lag(step_no) OVER run AS previous_step, lag(epoch_no) OVER run AS previous_epoch
FROM (SELECT DISTINCT run_id, step_no, epoch_no FROM batch_log WHERE split_name = 'train')
WINDOW run AS (PARTITION BY run_id ORDER BY step_no)
QUALIFY previous_epoch <> epoch_no
