WITH epochs AS (
    SELECT run_id, epoch_no, sum(n_correct) / sum(n_rows) AS accuracy
    FROM (SELECT DISTINCT * FROM batch_log WHERE split_name = 'valid')
    GROUP BY ALL HAVING sum(n_rows) > 0
), judged AS (
    SELECT *, coalesce(accuracy > max(accuracy) OVER earlier, true) AS improves
    FROM epochs
    WINDOW earlier AS (PARTITION BY run_id ORDER BY epoch_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), stops AS (
    SELECT run_id, coalesce(min(epoch_no) FILTER (stalls), max(epoch_no)) AS stop_epoch, bool_or(stalls) AS stopped
    FROM (SELECT *, NOT bool_or(improves) OVER (PARTITION BY run_id ORDER BY epoch_no ROWS 4 PRECEDING) AS stalls
          FROM judged)
    GROUP BY run_id
)
SELECT run_id, stop_epoch, stopped, max(epoch_no) AS best_epoch, max(accuracy) AS best_val_acc
FROM stops JOIN judged USING (run_id) WHERE improves AND epoch_no <= stop_epoch GROUP BY ALL
