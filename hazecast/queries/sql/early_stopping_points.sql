WITH epochs AS (
    SELECT DISTINCT job_id, phase, trial, run, epoch, if(isfinite(val_loss), val_loss, NULL) AS loss
    FROM training_logs
), judged AS (
    SELECT *, coalesce(loss < coalesce(min(loss) OVER earlier, 'Infinity'), false) AS improves
    FROM epochs
    WINDOW earlier AS (PARTITION BY job_id, phase, trial, run ORDER BY epoch
                       ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
), tracked AS (
    SELECT *, max(if(improves, epoch, NULL)) OVER so_far AS best_epoch, min(loss) OVER so_far AS best_val_loss,
           NOT improves AND epoch - coalesce(best_epoch, 0) >= 10 AS stopped
    FROM judged
    WINDOW so_far AS (PARTITION BY job_id, phase, trial, run ORDER BY epoch)
)
SELECT job_id, phase, trial, run, stopped, epoch AS stop_epoch, best_epoch, best_val_loss
FROM tracked
QUALIFY row_number() OVER (PARTITION BY job_id, phase, trial, run
                           ORDER BY stopped DESC, if(stopped, epoch, -epoch::BIGINT)) = 1
