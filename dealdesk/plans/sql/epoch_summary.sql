SELECT run_id, epoch_no, count(*) FILTER (trains) AS n_batches,
       avg(loss) FILTER (trains AND isfinite(loss)) AS train_loss,
       sum(n_correct) FILTER (trains) / nullif(sum(n_rows) FILTER (trains), 0) AS train_acc,
       avg(loss) FILTER (validates AND isfinite(loss)) AS val_loss,
       sum(n_correct) FILTER (validates) / nullif(sum(n_rows) FILTER (validates), 0) AS val_acc,
       avg(grad_norm) FILTER (trains AND isfinite(grad_norm)) AS grad_norm_mean,
       max(grad_norm) FILTER (trains AND isfinite(grad_norm)) AS grad_norm_max
FROM (SELECT DISTINCT *, split_name = 'train' AS trains, split_name = 'valid' AS validates FROM batch_log)
GROUP BY ALL
